SELECT sale_date, product_id, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
    rank() OVER (PARTITION BY sale_date ORDER BY sum(amount) DESC NULLS LAST)::INTEGER AS sales_rank,
    rank() OVER (PARTITION BY sale_date ORDER BY sum(quantity) DESC NULLS LAST)::INTEGER
        AS units_rank,
    sum(amount)::DOUBLE / nullif(sum(sum(amount)) OVER (PARTITION BY sale_date), 0) AS day_share
FROM ({{sales_lines}})
GROUP BY sale_date, product_id
