SELECT order_id, customer_id, store_id, order_date, payment_method FROM ({{parsed_orders}})
