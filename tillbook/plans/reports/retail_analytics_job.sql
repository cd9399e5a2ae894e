WITH products AS ({{ingest_products_csv}}),
    store_orders AS (SELECT *, NULL::TIMESTAMP AS received_at FROM ({{ingest_orders_csv}})),
    order_items AS (SELECT *, NULL::TIMESTAMP AS received_at FROM ({{ingest_order_items_csv}}))
SELECT 'top_products_daily' AS report, * FROM ({{top_products_daily}})
UNION ALL BY NAME
SELECT 'month_category_ticket' AS report, * FROM ({{month_category_ticket}})
UNION ALL BY NAME
SELECT 'store_sales_outliers' AS report, * FROM ({{store_sales_outliers}})
