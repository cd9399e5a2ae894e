-- Sales lines of products that are in the catalog.
SELECT * FROM ({{sales_lines}}) JOIN products USING (product_id)
