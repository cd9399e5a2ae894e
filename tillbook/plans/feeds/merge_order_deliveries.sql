WITH stored AS ({{stream_order_upsert}}), delivered AS (
    SELECT order_id, customer_id, store_id, order_date, payment_method
    FROM ({{parsed_orders}})
    WHERE order_id IS NOT NULL AND file_name IN (
        SELECT file_name FROM ({{csv_header_check}})
        WHERE source_table = 'orders_csv' AND status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT d.*,
    CASE WHEN s.order_id IS NULL THEN 'inserted'
        WHEN d.customer_id IS DISTINCT FROM s.customer_id OR d.store_id IS DISTINCT FROM s.store_id
            OR d.order_date IS DISTINCT FROM s.order_date
            OR d.payment_method IS DISTINCT FROM s.payment_method THEN 'updated'
        ELSE 'unchanged' END AS merge_action
FROM delivered d LEFT JOIN stored s ON s.order_id = d.order_id
UNION ALL
SELECT order_id, customer_id, store_id, order_date, payment_method, 'unchanged'
FROM stored ANTI JOIN delivered USING (order_id)
