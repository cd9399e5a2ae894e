SELECT *, min(received_at) OVER (PARTITION BY order_id) AS first_received_at,
    count(*) OVER (PARTITION BY order_id) AS delivery_count
FROM store_orders
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY received_at DESC, customer_id DESC NULLS LAST, store_id DESC NULLS LAST,
        order_date DESC NULLS LAST, payment_method DESC NULLS LAST) = 1
