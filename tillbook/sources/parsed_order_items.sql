WITH landed AS (FROM order_items_csv)
SELECT *, wholes[1] AS order_item_id, wholes[2] AS order_id, wholes[3] AS product_id,
    TRY_CAST(wholes[4] AS INTEGER) AS quantity, numbers[5] AS unit_price, numbers[6] AS discount
FROM ({{split_lines}})
