WITH delivered_lines AS (
    SELECT order_item_id, order_id, quantity, unit_price
    FROM ({{parsed_order_items}})
    WHERE order_item_id IS NOT NULL AND file_name IN (
        SELECT file_name FROM ({{csv_header_check}})
        WHERE source_table = 'order_items_csv' AND status = 'ok')
    QUALIFY row_number() OVER (
        PARTITION BY order_item_id ORDER BY received_at DESC, line_id DESC) = 1
), merged_lines AS (
    FROM delivered_lines
    UNION ALL
    SELECT order_item_id, order_id, quantity, unit_price
    FROM ({{current_order_lines}}) ANTI JOIN delivered_lines USING (order_item_id)
), days AS (
    SELECT store_id, order_date, coalesce(sum(quantity * unit_price::DECIMAL(27, 8)), 0) AS amount
    FROM merged_lines JOIN ({{merge_order_deliveries}}) USING (order_id)
    WHERE store_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY store_id, order_date
), months AS (
    SELECT d.store_id, strftime(d.order_date, '%Y-%m') AS sale_month,
        round(sum(d.amount), 2)::DOUBLE AS revenue, count(p.amount)::INTEGER AS comparable_days,
        round(coalesce(sum(d.amount) FILTER (p.amount IS NOT NULL), 0), 2)::DOUBLE
            AS comparable_revenue,
        round(coalesce(sum(p.amount), 0), 2)::DOUBLE AS prior_revenue
    FROM days d LEFT JOIN days p ON p.store_id = d.store_id AND p.order_date = d.order_date - 364
    GROUP BY d.store_id, sale_month
)
SELECT *,
    CASE WHEN prior_revenue > 0 THEN (comparable_revenue - prior_revenue) / prior_revenue END
        AS growth
FROM months
