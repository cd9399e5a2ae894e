WITH exported(table_name, numbers, texts) AS (
    SELECT 'stores', [store_id::VARCHAR], [store_name, city] FROM stores
    UNION ALL
    SELECT 'products', [product_id::VARCHAR, list_price::DECIMAL(27, 2)::VARCHAR],
        [product_name, category]
    FROM products
    UNION ALL
    SELECT 'customers', [customer_id::VARCHAR, signup_date::VARCHAR], [email, city] FROM customers
    UNION ALL
    SELECT 'store_orders',
        [order_id::VARCHAR, customer_id::VARCHAR, store_id::VARCHAR, order_date::VARCHAR],
        [payment_method]
    FROM store_orders
    UNION ALL
    SELECT 'order_items',
        [order_item_id::VARCHAR, order_id::VARCHAR, product_id::VARCHAR, quantity::VARCHAR,
            unit_price::DECIMAL(27, 2)::VARCHAR, discount::DECIMAL(27, 2)::VARCHAR], []
    FROM order_items
), restored AS (
    SELECT table_name, numbers || [nullif(t, '') FOR t IN texts] AS cells,
        list_sum([length(t) FOR t IN texts]) AS characters
    FROM exported
), headers(table_name, header_line) AS (
    VALUES ('stores', 'store_id,store_name,city'),
        ('products', 'product_id,product_name,category,list_price'),
        ('customers', 'customer_id,email,city,signup_date'),
        ('store_orders', 'order_id,customer_id,store_id,order_date,payment_method'),
        ('order_items', 'order_item_id,order_id,product_id,quantity,unit_price,discount')
)
SELECT table_name, header_line, count(cells) AS row_count, count(DISTINCT cells) AS distinct_rows,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_fields,
    coalesce(sum(characters), 0)::BIGINT AS text_chars
FROM headers LEFT JOIN restored USING (table_name)
GROUP BY table_name, header_line
