SELECT * EXCLUDE (cents), cents / 100 AS revenue,
    sign(cents) * ((2 * abs(cents) + order_count) // (2 * order_count)) / 100 AS avg_ticket
FROM (
    SELECT CASE grouping(city, store_id, sale_month)
            WHEN 0 THEN 'store_month' WHEN 1 THEN 'store' WHEN 2 THEN 'city_month'
            WHEN 3 THEN 'city' WHEN 6 THEN 'month' ELSE 'total' END AS grain,
        city, store_id, sale_month, count(DISTINCT order_id) AS order_count,
        count(DISTINCT customer_id) AS unique_customers, (sum(amount) * 100)::HUGEINT AS cents
    FROM (SELECT * FROM ({{sales_lines}}) LEFT JOIN stores USING (store_id))
    GROUP BY ROLLUP (city, store_id), ROLLUP (sale_month)
    HAVING count(*) > 0
)
