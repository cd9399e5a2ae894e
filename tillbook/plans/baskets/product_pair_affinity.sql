WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held FROM ({{basket_members}})
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
    a.held AS orders_a, b.held AS orders_b,
    count(*) / a.held AS confidence_ab, count(*) / b.held AS confidence_ba,
    count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.held * b.held) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.held, b.held
HAVING count(*) >= 3
