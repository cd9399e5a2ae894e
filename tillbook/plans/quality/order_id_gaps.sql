WITH gaps AS (
    SELECT (lag(order_id) OVER (ORDER BY order_id))::HUGEINT + 1 AS low, order_id::HUGEINT - 1 AS high
    FROM (SELECT DISTINCT order_id FROM store_orders WHERE order_id IS NOT NULL)
    QUALIFY low <= high
)
SELECT low::BIGINT AS first_missing, high::BIGINT AS last_missing,
    (high - low + 1)::BIGINT AS missing_count, count(order_id) AS stranded_lines,
    count(DISTINCT order_id) AS stranded_orders, coalesce(sum(amount), 0)::DOUBLE AS stranded_revenue
FROM gaps LEFT JOIN ({{priced_lines}}) ON order_id BETWEEN low AND high
GROUP BY low, high
