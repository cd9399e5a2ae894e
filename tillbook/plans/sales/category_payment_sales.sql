SELECT category, payment_method, count(DISTINCT order_id) AS order_count,
    count(DISTINCT customer_id) AS unique_customers, sum(quantity)::BIGINT AS units,
    sum(amount)::DOUBLE AS revenue,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY category), 0) AS category_share
FROM ({{category_lines}})
GROUP BY category, payment_method
