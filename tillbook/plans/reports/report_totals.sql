-- What an audit of the stored reports must find, apart from their files and bytes.
WITH stored(report, period, amount) AS (
    SELECT 'top_products_daily', sale_date::VARCHAR, revenue FROM ({{top_products_daily}})
    UNION ALL
    SELECT 'month_category_ticket', sale_month, revenue FROM ({{month_category_ticket}})
    UNION ALL
    SELECT 'store_sales_outliers', sale_date::VARCHAR, day_sales FROM ({{store_sales_outliers}})
), names(report) AS (
    VALUES ('top_products_daily'), ('month_category_ticket'), ('store_sales_outliers')
)
SELECT names.report, count(stored.report) AS row_count,
    count(stored.report) - count(period) AS undated_rows,
    min(period) AS first_period, max(period) AS last_period,
    sum(amount::DECIMAL(27, 2))::DOUBLE AS total_amount
FROM names LEFT JOIN stored ON stored.report = names.report
GROUP BY names.report
