WITH RECURSIVE members AS ({{basket_members}}), held(order_id, ids) AS (
    SELECT order_id, [product_id] FROM members
    UNION ALL
    SELECT held.order_id, list_append(ids, product_id)
    FROM held JOIN members ON members.order_id = held.order_id AND product_id > ids[-1]
    QUALIFY count(*) OVER (PARTITION BY ids, product_id) >= 10
)
SELECT array_to_string(ids, ',') AS product_set, len(ids)::INTEGER AS set_size,
    count(*) AS order_count, count(*) / (SELECT count(DISTINCT order_id) FROM members) AS support
FROM held
WHERE len(ids) > 1
GROUP BY ids
