SELECT * FROM (
    SELECT 'top_products_daily' AS report,
        row_number() OVER (ORDER BY sale_date NULLS FIRST, sales_rank, product_id NULLS FIRST)
            ::INTEGER AS row_no, *
    FROM ({{top_products_daily}})
    UNION ALL BY NAME
    SELECT 'month_category_ticket' AS report,
        row_number() OVER (ORDER BY sale_month DESC NULLS LAST, category NULLS FIRST)
            ::INTEGER AS row_no, *
    FROM ({{month_category_ticket}})
    UNION ALL BY NAME
    SELECT 'store_sales_outliers' AS report,
        row_number() OVER (ORDER BY store_id NULLS FIRST, sale_date NULLS FIRST)
            ::INTEGER AS row_no, *
    FROM ({{store_sales_outliers}})
)
WHERE row_no <= 5
