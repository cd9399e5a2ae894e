WITH days AS (
    SELECT store_id, sale_date, (round(sum(amount), 2) * 100)::HUGEINT AS cents
    FROM ({{sales_lines}})
    GROUP BY store_id, sale_date
), sums AS (
    SELECT *, count(cents) OVER w AS n, sum(cents) OVER w AS total,
        sum(cents * cents) OVER w AS squares
    FROM days
    WINDOW w AS (PARTITION BY store_id ORDER BY sale_date NULLS FIRST
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
), rounded AS (
    SELECT *, sign(total) * ((2 * abs(total) + n) // nullif(2 * n, 0)) AS mean,
        CASE WHEN n < 2 THEN 0
            ELSE round(sqrt((n * squares - total * total) / (n * (n - 1))))::HUGEINT END AS deviation
    FROM sums
)
SELECT store_id, sale_date, cents / 100 AS day_sales, mean / 100 AS trailing_mean,
    deviation / 100 AS trailing_stddev, coalesce(cents > mean + 2 * deviation, false) AS is_outlier
FROM rounded
