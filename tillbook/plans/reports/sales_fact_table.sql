SELECT order_item_id, order_id, l.customer_id, l.store_id, order_date, payment_method, sale_month,
    s.city AS store_city, c.city AS customer_city, l.product_id,
    p.product_id IS NOT NULL AS product_known, category, quantity, unit_price,
    amount::DOUBLE AS line_revenue
FROM ({{sales_lines}}) l
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN stores s ON s.store_id = l.store_id
LEFT JOIN customers c ON c.customer_id = l.customer_id
