WITH RECURSIVE days AS MATERIALIZED (
    SELECT customer_id, product_id, order_date, sum(quantity) AS change,
        (-sum(quantity) FILTER (quantity < 0))::BIGINT AS returned_units,
        (-sum(amount) FILTER (quantity < 0))::DOUBLE AS refund,
        max(CASE WHEN max(quantity) > 0 THEN order_date END) OVER so_far AS last_purchase_date,
        row_number() OVER so_far AS day_no
    FROM ({{sales_lines}})
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND order_date IS NOT NULL
        AND quantity IS NOT NULL
    GROUP BY customer_id, product_id, order_date
    WINDOW so_far AS (PARTITION BY customer_id, product_id ORDER BY order_date)
), mornings AS (
    SELECT customer_id, product_id, day_no, 0::HUGEINT AS held FROM days WHERE day_no = 1
    UNION ALL
    SELECT customer_id, product_id, day_no + 1, greatest(held + change, 0)
    FROM mornings JOIN days USING (customer_id, product_id, day_no)
)
SELECT customer_id, product_id, order_date AS return_date, returned_units, refund,
    last_purchase_date,
    CASE WHEN last_purchase_date IS NULL THEN 'never_bought'
        WHEN held + change < 0 THEN 'more_than_bought'
        ELSE 'covered' END AS status
FROM days JOIN mornings USING (customer_id, product_id, day_no)
WHERE returned_units > 0
