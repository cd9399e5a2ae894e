SELECT line_seq,
    CASE WHEN order_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY order_id ORDER BY line_seq) END AS line_in_order,
    * EXCLUDE (line_seq, received_at)
FROM (
    SELECT *, row_number() OVER (
        ORDER BY order_id NULLS LAST, order_item_id NULLS LAST, product_id NULLS LAST,
            quantity NULLS LAST, unit_price NULLS LAST, discount NULLS LAST) AS line_seq
    FROM order_items
)
