SELECT strftime(received_at, '%Y-%m') AS load_month,
    CASE WHEN headers IS NULL THEN 'no_order'
        WHEN p.product_id IS NULL THEN 'unknown_product'
        ELSE 'reported' END AS outcome,
    count(*) AS line_count, coalesce(sum(amount), 0)::DOUBLE AS line_revenue,
    coalesce(sum(headers), 0)::BIGINT AS joined_count,
    coalesce(sum(amount * headers), 0)::DOUBLE AS joined_revenue
FROM ({{priced_lines}}) l
LEFT JOIN (SELECT order_id, count(*) AS headers FROM store_orders GROUP BY order_id) USING (order_id)
LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY load_month, outcome
