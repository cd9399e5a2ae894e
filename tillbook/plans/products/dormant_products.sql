SELECT p.product_id, category, max(order_date) AS last_sale_date,
    (DATE '2024-12-31' - max(order_date))::INTEGER AS idle_days,
    coalesce(sum(amount), 0)::DOUBLE AS past_revenue, count(DISTINCT store_id) AS store_count
FROM products p
LEFT JOIN (
    FROM ({{sales_lines}}) WHERE quantity > 0 AND order_date <= DATE '2024-12-31'
) l ON l.product_id = p.product_id
GROUP BY p.product_id, category
HAVING idle_days IS NULL OR idle_days >= 90
