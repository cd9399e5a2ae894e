WITH visits AS (
    SELECT customer_id, category, sale_month, date_trunc('month', order_date) AS first_day,
        sum(amount) AS spent
    FROM ({{category_lines}})
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY customer_id, category, sale_month, first_day
), gaps AS (
    SELECT *, date_diff('month',
        lag(first_day) OVER (PARTITION BY customer_id, category ORDER BY first_day), first_day) AS away
    FROM visits
)
SELECT sale_month, category, count(*) FILTER (away IS NULL) AS new_customers,
    count(*) FILTER (away = 1) AS retained_customers,
    count(*) FILTER (away > 1) AS returning_customers,
    coalesce(sum(spent) FILTER (away IS NULL), 0)::DOUBLE AS new_revenue
FROM gaps
GROUP BY sale_month, category
