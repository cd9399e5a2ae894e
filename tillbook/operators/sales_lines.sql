-- Every pair of an order row and a line row with the same order_id.
SELECT
    i.* EXCLUDE (received_at), o.* EXCLUDE (order_id, received_at),
    o.order_date AS sale_date, strftime(o.order_date, '%Y-%m') AS sale_month,
    greatest(o.received_at, i.received_at) AS arrived_at
FROM ({{priced_lines}}) i JOIN store_orders o ON o.order_id = i.order_id
