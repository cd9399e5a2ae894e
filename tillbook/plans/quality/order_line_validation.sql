SELECT * EXCLUDE (received_at),
    concat_ws(',',
        CASE WHEN order_item_id IS NULL OR order_id IS NULL OR product_id IS NULL
            THEN 'missing_id' END,
        CASE WHEN (quantity BETWEEN 1 AND 5) IS NOT TRUE THEN 'bad_quantity' END,
        CASE WHEN (unit_price BETWEEN 6.5 AND 500) IS NOT TRUE THEN 'bad_price' END,
        CASE WHEN (discount BETWEEN 0 AND 0.35) IS NOT TRUE THEN 'bad_discount' END) AS reasons
FROM order_items
WHERE reasons <> ''
