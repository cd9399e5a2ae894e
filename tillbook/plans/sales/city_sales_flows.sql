SELECT * EXCLUDE (amount), amount::DOUBLE AS revenue,
    amount::DOUBLE / nullif(sum(amount) OVER (PARTITION BY home_city), 0) AS home_share
FROM (
    SELECT nullif(lower(trim(c.city, ' ')), '') AS home_city,
        nullif(lower(trim(s.city, ' ')), '') AS store_city,
        count(DISTINCT l.customer_id) AS unique_customers, count(DISTINCT order_id) AS order_count,
        coalesce(sum(amount), 0) AS amount
    FROM ({{sales_lines}}) l
    LEFT JOIN customers c ON c.customer_id = l.customer_id
    LEFT JOIN stores s ON s.store_id = l.store_id
    GROUP BY home_city, store_city
)
