-- Each timely pair is passed to the batch report as an order of its own with one line.
WITH timely AS MATERIALIZED (
    SELECT row_number() OVER () AS order_id, store_id, order_date, quantity, unit_price, i.received_at
    FROM order_items i
    JOIN store_orders o ON o.order_id = i.order_id
        AND o.received_at BETWEEN i.received_at - INTERVAL 168 HOUR AND i.received_at + INTERVAL 168 HOUR
)
FROM (
    WITH store_orders AS (SELECT order_id, store_id, order_date, received_at FROM timely),
        order_items AS (SELECT order_id, quantity, unit_price, received_at FROM timely)
    FROM ({{store_sales_outliers}})
)
