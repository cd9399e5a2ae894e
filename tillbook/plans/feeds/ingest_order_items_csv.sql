SELECT order_item_id, order_id, product_id, quantity, unit_price, discount
FROM ({{parsed_order_items}})
