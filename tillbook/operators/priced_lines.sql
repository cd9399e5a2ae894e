-- Order lines with their exact revenue.
SELECT *, quantity * unit_price::DECIMAL(27, 8) AS amount FROM order_items
