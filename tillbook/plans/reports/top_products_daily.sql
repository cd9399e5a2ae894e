SELECT sale_date, product_id, sum(quantity)::BIGINT AS units,
    round(sum(amount), 2)::DOUBLE AS revenue,
    rank() OVER (PARTITION BY sale_date ORDER BY round(sum(amount), 2) DESC NULLS LAST)::INTEGER
        AS sales_rank
FROM ({{sales_lines}})
GROUP BY sale_date, product_id
QUALIFY sales_rank <= 10
