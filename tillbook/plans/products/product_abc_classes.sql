WITH earners AS (
    SELECT product_id, sum(amount) AS earned
    FROM ({{sales_lines}})
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING earned > 0
), placed AS (
    SELECT *, row_number() OVER w AS place, sum(earned) OVER w AS so_far, sum(earned) OVER () AS total
    FROM earners
    WINDOW w AS (ORDER BY earned DESC, product_id)
)
SELECT product_id, earned::DOUBLE AS revenue, place, so_far::DOUBLE / total AS cumulative_share,
    CASE WHEN (so_far - earned) * 100 < total * 80 THEN 'A'
        WHEN (so_far - earned) * 100 < total * 95 THEN 'B'
        ELSE 'C' END AS abc_class
FROM placed
