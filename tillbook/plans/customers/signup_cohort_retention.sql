SELECT cohort_month, date_diff('month', signup_date, order_date)::INTEGER AS month_offset,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) / cohort_size AS retention
FROM store_orders
JOIN (
    SELECT *, strftime(signup_date, '%Y-%m') AS cohort_month,
        count(*) OVER (PARTITION BY strftime(signup_date, '%Y-%m')) AS cohort_size
    FROM customers
) USING (customer_id)
WHERE month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_size
