WITH delivered AS (
    SELECT 'products_csv' AS source_table,
        ['product_id', 'product_name', 'category', 'list_price'] AS expected, *
    FROM products_csv
    UNION ALL
    SELECT 'orders_csv', ['order_id', 'customer_id', 'store_id', 'order_date', 'payment_method'], *
    FROM orders_csv
    UNION ALL
    SELECT 'order_items_csv',
        ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'discount'], *
    FROM order_items_csv
), files AS (
    SELECT source_table, file_name, expected,
        max(line_text) FILTER (line_no = 1) AS first_line,
        count(*) FILTER (line_no <> 1 AND trim(line_text, ' ') <> '') AS data_lines
    FROM delivered
    GROUP BY source_table, file_name, expected
), named AS (
    SELECT *, string_split(lower(regexp_replace(first_line, '^\x{FEFF}|"', '', 'g')), ',') AS given
    FROM files
)
SELECT source_table, file_name,
    CASE WHEN given = expected THEN 'ok'
        WHEN list_sort(given) = list_sort(expected) THEN 'reordered'
        ELSE 'mismatch' END AS status,
    data_lines
FROM named
