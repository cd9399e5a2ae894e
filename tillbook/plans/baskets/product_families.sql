WITH RECURSIVE strong AS (
    FROM ({{product_pair_affinity}}) WHERE 50 * pair_orders >= orders_a + orders_b - pair_orders
), links(product_id, partner) AS (
    SELECT product_a, product_b FROM strong UNION ALL SELECT product_b, product_a FROM strong
), reached(product_id, origin) AS (
    SELECT DISTINCT product_id, product_id FROM ({{basket_members}})
    UNION
    SELECT partner, origin FROM reached JOIN links USING (product_id) WHERE origin < partner
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size,
    (SELECT count(*) FROM links WHERE links.product_id = reached.product_id) AS link_count
FROM reached
GROUP BY product_id
