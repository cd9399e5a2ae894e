SELECT * EXCLUDE (cents), cents / 100 AS revenue,
    sign(cents) * ((2 * abs(cents) + order_count) // (2 * order_count)) / 100 AS avg_ticket
FROM (
    SELECT sale_month, category, count(DISTINCT customer_id) AS unique_customers,
        count(DISTINCT order_id) AS order_count, (round(sum(amount), 2) * 100)::HUGEINT AS cents
    FROM ({{category_lines}})
    GROUP BY sale_month, category
)
