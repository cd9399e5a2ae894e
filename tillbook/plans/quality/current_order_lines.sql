SELECT *, count(*) OVER (PARTITION BY order_item_id) AS delivery_count,
    count(DISTINCT (order_id, product_id, quantity, unit_price, discount))
        OVER (PARTITION BY order_item_id) AS version_count
FROM order_items
WHERE order_item_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY received_at DESC, order_id DESC NULLS LAST, product_id DESC NULLS LAST,
        quantity DESC NULLS LAST, unit_price DESC NULLS LAST, discount DESC NULLS LAST) = 1
