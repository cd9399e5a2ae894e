WITH starts AS (
    SELECT *, sale_date - 1 IS DISTINCT FROM
        lag(sale_date) OVER (PARTITION BY product_id ORDER BY sale_date) AS opens_run
    FROM ({{top_products_daily}})
    WHERE sale_date IS NOT NULL AND product_id IS NOT NULL
), runs AS (
    SELECT *, sum(opens_run::INTEGER) OVER (PARTITION BY product_id ORDER BY sale_date) AS run
    FROM starts
)
SELECT product_id, min(sale_date) AS first_date, max(sale_date) AS last_date,
    count(*)::INTEGER AS day_count, min(sales_rank) AS best_rank,
    (count(*) FILTER (sales_rank = 1))::INTEGER AS days_first,
    sum(revenue::DECIMAL(27, 2))::DOUBLE AS revenue
FROM runs
GROUP BY product_id, run
