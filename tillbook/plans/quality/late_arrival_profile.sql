SELECT *, sum(line_count) OVER (ORDER BY delay_days) / sum(line_count) OVER () AS arrived_share
FROM (
    SELECT (arrived_at::DATE - order_date)::INTEGER AS delay_days, count(*) AS line_count,
        count(DISTINCT order_id) AS order_count, sum(amount)::DOUBLE AS revenue
    FROM ({{sales_lines}})
    WHERE order_date IS NOT NULL
    GROUP BY delay_days
)
