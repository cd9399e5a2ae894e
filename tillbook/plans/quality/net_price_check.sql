WITH priced AS (
    SELECT i.* EXCLUDE (received_at), list_price, p.product_id IS NOT NULL AS listed,
        list_price::DECIMAL(20, 2) * (1 - discount::DECIMAL(12, 2)) AS net
    FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
)
SELECT * EXCLUDE (listed, net), round(net, 2)::DOUBLE AS expected_price,
    CASE WHEN NOT listed THEN 'unknown_product'
        WHEN net IS NULL OR unit_price IS NULL THEN 'incomplete'
        WHEN unit_price::DECIMAL(20, 2) - net > 0.005 THEN 'overcharged'
        WHEN net - unit_price::DECIMAL(20, 2) > 0.005 THEN 'undercharged' END AS status
FROM priced
WHERE status IS NOT NULL
