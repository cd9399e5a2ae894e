WITH buyers AS (
    SELECT customer_id, (DATE '2024-12-31' - max(order_date))::INTEGER AS recency_days,
        count(DISTINCT order_id) AS order_count, coalesce(sum(amount), 0) AS spent,
        count(*) OVER () AS n
    FROM ({{sales_lines}})
    WHERE customer_id IS NOT NULL AND order_date <= DATE '2024-12-31'
    GROUP BY customer_id
)
SELECT customer_id, recency_days, order_count, spent::DOUBLE AS revenue,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // n)::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INTEGER AS spend_score
FROM buyers
