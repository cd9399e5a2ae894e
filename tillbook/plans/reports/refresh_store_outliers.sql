WITH early_orders AS (FROM store_orders WHERE received_at < TIMESTAMP '2024-12-01'),
    early_items AS (FROM order_items WHERE received_at < TIMESTAMP '2024-12-01')
SELECT report.*,
    CASE WHEN earlier.is_outlier IS NULL THEN 'new'
        WHEN earlier.day_sales IS DISTINCT FROM report.day_sales
            OR earlier.trailing_mean IS DISTINCT FROM report.trailing_mean
            OR earlier.trailing_stddev <> report.trailing_stddev
            OR earlier.is_outlier <> report.is_outlier THEN 'changed'
        ELSE 'same' END AS row_change,
    earlier.is_outlier AS was_outlier
FROM ({{store_sales_outliers}}) report
LEFT JOIN (
    WITH store_orders AS (FROM early_orders), order_items AS (FROM early_items)
    FROM ({{store_sales_outliers}})
) earlier ON earlier.store_id IS NOT DISTINCT FROM report.store_id
    AND earlier.sale_date IS NOT DISTINCT FROM report.sale_date
