WITH days AS (
    SELECT product_id, sale_date, count(*) AS lines, sum(amount) AS amount
    FROM ({{sales_lines}})
    WHERE product_id IS NOT NULL AND sale_date <= DATE '2024-12-31' AND quantity > 0
    GROUP BY product_id, sale_date
), chain AS (
    SELECT sale_date, sum(lines) AS traffic FROM days GROUP BY sale_date
), lives AS (
    SELECT product_id, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
        count(*) AS sale_days, sum(lines) AS lines, sum(amount) AS amount
    FROM days
    GROUP BY product_id
), spells AS (
    SELECT product_id, sale_date + 1 AS first_date,
        lead(sale_date) OVER (PARTITION BY product_id ORDER BY sale_date) AS next_sale,
        coalesce(next_sale - 1, max(sale_date) OVER ()) AS last_date
    FROM days
), measured AS (
    SELECT *, (last_date - first_date + 1)::INTEGER AS day_count,
        (SELECT sum(traffic) FROM chain WHERE sale_date BETWEEN first_date AND last_date) AS during,
        (SELECT sum(traffic) FROM chain WHERE sale_date BETWEEN first_sale AND last_sale
            AND sale_date NOT BETWEEN first_date AND last_date) AS otherwise
    FROM spells JOIN lives USING (product_id)
)
SELECT product_id, first_date, last_date, day_count, lines * during / otherwise AS missed_lines,
    amount::DOUBLE * during / otherwise AS missed_revenue, next_sale IS NULL AS ongoing,
    CASE WHEN sale_days < 14 THEN 'thin_history' WHEN day_count >= 90 THEN 'long_absence'
        ELSE 'stockout' END AS kind
FROM measured
WHERE lines * during >= 12 * otherwise
