SELECT category,
    CASE WHEN discount = 0 THEN 'none'
        WHEN discount > 0 AND discount <= 0.10 THEN 'low'
        WHEN discount > 0.10 AND discount <= 0.20 THEN 'medium'
        WHEN discount > 0.20 AND discount <= 0.35 THEN 'high'
        ELSE 'invalid' END AS band,
    count(*) AS line_count, sum(quantity)::BIGINT AS units, sum(amount)::DOUBLE AS revenue,
    sum(quantity * list_price::DECIMAL(27, 2))::DOUBLE AS list_value,
    sum(quantity * (list_price::DECIMAL(27, 2) - unit_price::DECIMAL(27, 2)))::DOUBLE AS given_away
FROM ({{priced_lines}}) JOIN products USING (product_id)
GROUP BY category, band
