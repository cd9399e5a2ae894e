WITH landed AS (FROM products_csv)
SELECT *, wholes[1] AS product_id, texts[2] AS product_name, texts[3] AS category,
    numbers[4] AS list_price
FROM ({{split_lines}})
