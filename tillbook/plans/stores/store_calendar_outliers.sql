WITH days AS (
    SELECT store_id, sale_date, (coalesce(sum(amount), 0) * 100)::HUGEINT AS cents
    FROM ({{sales_lines}})
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL
    GROUP BY store_id, sale_date
), sums AS (
    SELECT store_id, t.sale_date,
        coalesce(sum(cents) FILTER (d.sale_date = t.sale_date), 0) AS own,
        coalesce(sum(cents) FILTER (d.sale_date < t.sale_date), 0) AS total,
        coalesce(sum(cents * cents) FILTER (d.sale_date < t.sale_date), 0) AS squares
    FROM (SELECT DISTINCT sale_date FROM days) t
    JOIN days d ON d.sale_date BETWEEN t.sale_date - 30 AND t.sale_date
    GROUP BY store_id, t.sale_date
)
SELECT store_id, sale_date, own / 100 AS day_sales, total / 3000 AS trailing_mean,
    sqrt(scatter / (30 * 29)) / 100 AS trailing_stddev,
    CASE WHEN gap * gap * 29 <= 4 * 30 * scatter THEN 'normal'
        WHEN gap > 0 THEN 'high'
        ELSE 'low' END AS direction
FROM (SELECT *, 30 * own - total AS gap, 30 * squares - total * total AS scatter FROM sums)
