WITH prices AS (
    SELECT product_id, list_price, NULL::DATE AS valid_from FROM products
    UNION ALL
    SELECT product_id, list_price, received_at::DATE
    FROM ({{parsed_products}})
    WHERE product_id IS NOT NULL AND file_name IN (
        SELECT file_name FROM ({{csv_header_check}})
        WHERE source_table = 'products_csv' AND status = 'ok')
    QUALIFY row_number() OVER (
        PARTITION BY product_id, received_at::DATE ORDER BY received_at DESC, line_id DESC) = 1
), changes AS (
    FROM prices
    WINDOW timeline AS (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
    QUALIFY row_number() OVER timeline = 1
        OR list_price IS DISTINCT FROM lag(list_price) OVER timeline
)
SELECT *,
    CASE WHEN product_id IN (SELECT product_id FROM prices WHERE valid_from IS NOT NULL)
        THEN lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from NULLS FIRST)
        ELSE (SELECT min(valid_from) FROM prices) END AS valid_to
FROM changes
