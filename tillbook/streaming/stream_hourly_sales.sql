SELECT date_trunc('hour', first_seen) AS hour_start, count(*) AS line_count,
    sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue
FROM (
    SELECT * EXCLUDE (received_at), min(received_at) AS first_seen
    FROM ({{priced_lines}})
    GROUP BY ALL
)
GROUP BY hour_start
