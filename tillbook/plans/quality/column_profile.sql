WITH cells AS (
    SELECT 'stores' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stores)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'products' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM products)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'store_orders' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM store_orders)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'order_items' AS table_name, column_name, cell
    FROM (SELECT COLUMNS(* EXCLUDE (received_at))::VARCHAR FROM order_items)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), declared(table_name, names) AS (
    VALUES ('stores', ['store_id', 'store_name', 'city']),
        ('products', ['product_id', 'product_name', 'category', 'list_price']),
        ('customers', ['customer_id', 'email', 'city', 'signup_date']),
        ('store_orders', ['order_id', 'customer_id', 'store_id', 'order_date', 'payment_method']),
        ('order_items',
            ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'discount'])
), tallies AS (
    SELECT table_name, column_name, is_number,
        CASE WHEN is_number AND cell = '-0.0' THEN '0.0' ELSE cell END AS content, count(*) AS copies
    FROM (SELECT *, column_name ~ '.*_id|.*_price|quantity|discount' AS is_number FROM cells)
    GROUP BY table_name, column_name, is_number, content
)
SELECT table_name, column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (content IS NULL), 0)::BIGINT AS null_count,
    count(content) AS distinct_count,
    coalesce(max(copies) FILTER (content IS NOT NULL), 0) AS top_count,
    min(TRY_CAST(content AS DOUBLE)) FILTER (is_number) AS min_number,
    max(TRY_CAST(content AS DOUBLE)) FILTER (is_number) AS max_number,
    min(TRY_CAST(content AS DATE)) FILTER (column_name LIKE '%_date') AS min_date,
    max(TRY_CAST(content AS DATE)) FILTER (column_name LIKE '%_date') AS max_date
FROM (SELECT table_name, unnest(names) AS column_name FROM declared)
LEFT JOIN tallies USING (table_name, column_name)
GROUP BY table_name, column_name
