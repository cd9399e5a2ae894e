WITH landed AS (FROM orders_csv)
SELECT *, wholes[1] AS order_id, wholes[2] AS customer_id, wholes[3] AS store_id,
    dates[4] AS order_date, texts[5] AS payment_method
FROM ({{split_lines}})
