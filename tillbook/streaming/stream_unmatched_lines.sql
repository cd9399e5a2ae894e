SELECT order_item_id, l.order_id, l.received_at, amount::DOUBLE AS line_revenue,
    CASE WHEN l.order_id IS NULL THEN 'no_order_id' ELSE 'order_not_seen' END AS reason
FROM ({{priced_lines}}) l
ANTI JOIN store_orders o ON o.order_id = l.order_id
    AND o.received_at BETWEEN l.received_at - INTERVAL 168 HOUR AND l.received_at + INTERVAL 168 HOUR
