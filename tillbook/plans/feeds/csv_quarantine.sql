WITH judged AS (
    SELECT 'products_csv' AS source_table, line_id, file_name, line_no, line_text,
        len(texts)::INTEGER AS field_count, 4 AS width,
        CASE WHEN texts[1] IS NOT NULL AND product_id IS NULL THEN 'product_id'
            WHEN texts[4] IS NOT NULL AND list_price IS NULL THEN 'list_price' END AS bad_column
    FROM ({{parsed_products}})
    UNION ALL
    SELECT 'orders_csv', line_id, file_name, line_no, line_text, len(texts)::INTEGER, 5,
        CASE WHEN texts[1] IS NOT NULL AND order_id IS NULL THEN 'order_id'
            WHEN texts[2] IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
            WHEN texts[3] IS NOT NULL AND store_id IS NULL THEN 'store_id'
            WHEN texts[4] IS NOT NULL AND order_date IS NULL THEN 'order_date' END
    FROM ({{parsed_orders}})
    UNION ALL
    SELECT 'order_items_csv', line_id, file_name, line_no, line_text, len(texts)::INTEGER, 6,
        CASE WHEN texts[1] IS NOT NULL AND order_item_id IS NULL THEN 'order_item_id'
            WHEN texts[2] IS NOT NULL AND order_id IS NULL THEN 'order_id'
            WHEN texts[3] IS NOT NULL AND product_id IS NULL THEN 'product_id'
            WHEN texts[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
            WHEN texts[5] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
            WHEN texts[6] IS NOT NULL AND discount IS NULL THEN 'discount' END
    FROM ({{parsed_order_items}})
)
SELECT * EXCLUDE (width),
    CASE WHEN field_count < width THEN 'too_few_fields'
        WHEN field_count > width THEN 'too_many_fields'
        ELSE 'bad_value' END AS reason
FROM judged
WHERE field_count <> width OR bad_column IS NOT NULL
