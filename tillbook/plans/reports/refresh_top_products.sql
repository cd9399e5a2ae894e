SELECT report.*, touched.sale_date_seen IS NOT NULL AS refreshed
FROM ({{top_products_daily}}) report
LEFT JOIN (
    SELECT DISTINCT sale_date, true AS sale_date_seen
    FROM ({{sales_lines}}) WHERE arrived_at >= TIMESTAMP '2024-12-01'
) touched ON touched.sale_date IS NOT DISTINCT FROM report.sale_date
