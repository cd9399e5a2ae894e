WITH sources(link, id) AS (
    SELECT 'item_order', order_id FROM order_items
    UNION ALL SELECT 'item_product', product_id FROM order_items
    UNION ALL SELECT 'order_customer', customer_id FROM store_orders
    UNION ALL SELECT 'order_store', store_id FROM store_orders
    UNION ALL SELECT 'order_item', order_id FROM store_orders
), targets(link, id) AS (
    SELECT 'item_order', order_id FROM store_orders
    UNION ALL SELECT 'item_product', product_id FROM products
    UNION ALL SELECT 'order_customer', customer_id FROM customers
    UNION ALL SELECT 'order_store', store_id FROM stores
    UNION ALL SELECT 'order_item', order_id FROM order_items
), matched AS (
    SELECT link, id, coalesce(found, 0) AS found
    FROM sources
    LEFT JOIN (SELECT link, id, count(*) AS found FROM targets GROUP BY link, id) USING (link, id)
), links(link) AS (
    VALUES ('item_order'), ('item_product'), ('order_customer'), ('order_store'), ('order_item')
)
SELECT link, count(found) AS source_rows, count(found) - count(id) AS null_rows,
    count(id) FILTER (found = 0) AS dangling_rows,
    count(DISTINCT id) FILTER (found = 0) AS dangling_keys,
    count(id) FILTER (found = 1) AS single_rows, count(id) FILTER (found > 1) AS multiple_rows
FROM links LEFT JOIN matched USING (link)
GROUP BY link
