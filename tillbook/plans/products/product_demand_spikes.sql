WITH days AS (
    SELECT product_id, sale_date, sum(quantity) AS sold
    FROM ({{sales_lines}})
    WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND quantity IS NOT NULL
    GROUP BY product_id, sale_date
), histories AS (
    SELECT *, count(*) OVER w AS n, sum(sold) OVER w AS total, sum(sold * sold) OVER w AS squares,
        stddev_samp(sold) OVER w AS deviation
    FROM days
    WINDOW w AS (PARTITION BY product_id ORDER BY sale_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT product_id, sale_date, sold::BIGINT AS units, n::INTEGER AS history_days,
    total / n AS trailing_mean, deviation AS trailing_stddev
FROM (SELECT *, n * sold - total AS gap FROM histories)
WHERE n >= 2 AND gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total)
