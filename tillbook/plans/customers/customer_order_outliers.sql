WITH purchases AS (
    SELECT customer_id, order_date, order_id, (sum(amount) * 100)::HUGEINT AS cents
    FROM ({{sales_lines}})
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY customer_id, order_date, order_id
), histories AS (
    SELECT *, count(*) OVER w AS n, sum(cents) OVER w AS total, sum(cents * cents) OVER w AS squares,
        stddev_samp(cents) OVER w AS deviation
    FROM purchases
    WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id
        ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT customer_id, order_date, order_id, cents / 100 AS amount, n::INTEGER AS history_count,
    total / n / 100 AS trailing_mean, deviation / 100 AS trailing_stddev
FROM (SELECT *, n * cents - total AS gap FROM histories)
WHERE n >= 2 AND gap > 0 AND gap * gap * (n - 1) > 4 * n * (n * squares - total * total)
