WITH latest_orders AS (
    SELECT * EXCLUDE (first_received_at, delivery_count) FROM ({{stream_order_upsert}})
), latest_items AS (
    SELECT * EXCLUDE (delivery_count, version_count) FROM ({{current_order_lines}})
    UNION ALL
    FROM order_items WHERE order_item_id IS NULL
)
SELECT report.store_id, report.sale_date, report.day_sales, latest.day_sales AS current_sales,
    CASE WHEN report.is_outlier THEN 'false_alarm' ELSE 'hidden_peak' END AS finding
FROM ({{store_sales_outliers}}) report
LEFT JOIN (
    WITH store_orders AS (FROM latest_orders), order_items AS (FROM latest_items)
    FROM ({{store_sales_outliers}})
) latest ON latest.store_id IS NOT DISTINCT FROM report.store_id
    AND latest.sale_date IS NOT DISTINCT FROM report.sale_date
WHERE report.is_outlier <> coalesce(latest.is_outlier, false)
