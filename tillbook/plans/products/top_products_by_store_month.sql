WITH in_store AS (
    SELECT store_id, sale_month, product_id, sum(quantity)::BIGINT AS units,
        sum(amount)::DOUBLE AS revenue,
        rank() OVER (PARTITION BY store_id, sale_month ORDER BY sum(amount) DESC NULLS LAST)
            ::INTEGER AS sales_rank
    FROM ({{sales_lines}})
    GROUP BY store_id, sale_month, product_id
), in_chain AS (
    SELECT sale_month, product_id,
        rank() OVER (PARTITION BY sale_month ORDER BY sum(amount) DESC NULLS LAST)::INTEGER
            AS chain_rank
    FROM ({{sales_lines}})
    GROUP BY sale_month, product_id
)
SELECT store_id, s.sale_month, s.product_id, product_name, units, revenue, sales_rank, chain_rank
FROM in_store s
JOIN in_chain c ON c.sale_month IS NOT DISTINCT FROM s.sale_month
    AND c.product_id IS NOT DISTINCT FROM s.product_id
LEFT JOIN products p ON p.product_id = s.product_id
WHERE sales_rank <= 10
