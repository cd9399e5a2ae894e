WITH early_orders AS (FROM store_orders WHERE received_at < TIMESTAMP '2024-12-01'),
    early_items AS (FROM order_items WHERE received_at < TIMESTAMP '2024-12-01')
SELECT report.*, earlier.unique_customers AS old_customers,
    earlier.order_count AS old_order_count, earlier.revenue AS old_revenue
FROM ({{month_category_ticket}}) report
LEFT JOIN (
    WITH store_orders AS (FROM early_orders), order_items AS (FROM early_items)
    FROM ({{month_category_ticket}})
) earlier ON earlier.sale_month IS NOT DISTINCT FROM report.sale_month
    AND earlier.category IS NOT DISTINCT FROM report.category
