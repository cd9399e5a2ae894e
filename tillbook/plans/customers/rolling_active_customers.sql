SELECT d.store_id, d.order_date AS sale_date,
    count(DISTINCT customer_id) FILTER (o.order_date = d.order_date) AS day_customers,
    count(DISTINCT customer_id) AS active_customers
FROM (SELECT DISTINCT store_id, order_date FROM store_orders) d
JOIN store_orders o ON o.store_id = d.store_id
    AND o.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY d.store_id, d.order_date
