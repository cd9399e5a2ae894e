WITH edition AS (
    SELECT product_id, product_name, category, list_price
    FROM ({{parsed_products}})
    WHERE product_id IS NOT NULL AND file_name IN (
        SELECT file_name FROM ({{csv_header_check}})
        WHERE source_table = 'products_csv' AND status = 'ok')
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY received_at DESC, line_id DESC) = 1
)
SELECT e.*, p.category AS old_category, p.list_price AS old_list_price,
    CASE WHEN p.product_id IS NULL THEN 'added'
        WHEN e.product_name IS DISTINCT FROM p.product_name OR e.category IS DISTINCT FROM p.category
            OR e.list_price IS DISTINCT FROM p.list_price THEN 'changed'
        ELSE 'unchanged' END AS merge_action
FROM edition e LEFT JOIN products p ON p.product_id = e.product_id
UNION ALL
SELECT product_id, product_name, category, list_price, category, list_price, 'retired'
FROM products ANTI JOIN edition USING (product_id)
