WITH months AS (
    SELECT category, sale_month, date_trunc('month', order_date) AS first_day,
        coalesce(sum(amount), 0) AS amount
    FROM ({{category_lines}})
    WHERE order_date IS NOT NULL
    GROUP BY category, sale_month, first_day
)
SELECT m.category, m.sale_month, m.amount::DOUBLE AS revenue, p.amount::DOUBLE AS previous_revenue,
    CASE WHEN p.amount > 0 THEN (m.amount - p.amount)::DOUBLE / p.amount END AS growth,
    m.amount::DOUBLE / nullif(sum(m.amount) OVER (PARTITION BY m.sale_month), 0) AS month_share,
    sum(m.amount) OVER (PARTITION BY m.category, year(m.first_day) ORDER BY m.first_day)::DOUBLE
        AS year_to_date
FROM months m
LEFT JOIN months p ON p.category IS NOT DISTINCT FROM m.category
    AND p.first_day = m.first_day - INTERVAL 1 MONTH
