WITH RECURSIVE days AS (
    SELECT store_id, (sum(amount) * 100)::HUGEINT AS cents
    FROM ({{sales_lines}})
    WHERE store_id IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
    GROUP BY store_id, sale_date
), passes(store_id, day_count, round_count, kept) AS (
    SELECT store_id, count(*), 0, list(cents) FROM days GROUP BY store_id
    UNION ALL
    SELECT store_id, day_count, round_count + 1, survivors
    FROM (
        SELECT *, [x FOR x IN kept IF n * x <= total
            OR (n * x - total) * (n * x - total) * (n - 1) <= 4 * n * (n * squares - total * total)]
            AS survivors
        FROM (
            SELECT *, len(kept) AS n, list_sum(kept) AS total,
                list_sum([x * x FOR x IN kept]) AS squares
            FROM passes
        )
    )
    WHERE len(survivors) < n
)
SELECT store_id, day_count, len(kept) AS kept_days, round_count,
    list_avg(kept) / 100 AS baseline_mean, coalesce(list_stddev_samp(kept), 0) / 100 AS baseline_stddev,
    list_max(kept) / 100 AS max_kept
FROM passes
QUALIFY round_count = max(round_count) OVER (PARTITION BY store_id)
