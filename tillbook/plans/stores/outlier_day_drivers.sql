SELECT f.store_id, f.sale_date, product_id, day_sales, sum(amount)::DOUBLE AS revenue,
    count(DISTINCT order_id) AS order_count,
    rank() OVER (PARTITION BY f.store_id, f.sale_date ORDER BY sum(amount) DESC)::INTEGER
        AS sales_rank,
    sum(amount)::DOUBLE / nullif(day_sales, 0) AS day_share
FROM ({{store_sales_outliers}}) f
JOIN ({{sales_lines}}) l ON l.store_id IS NOT DISTINCT FROM f.store_id
    AND l.sale_date IS NOT DISTINCT FROM f.sale_date
WHERE is_outlier
GROUP BY f.store_id, f.sale_date, product_id, day_sales
HAVING sum(amount) IS NOT NULL
QUALIFY sales_rank <= 3
