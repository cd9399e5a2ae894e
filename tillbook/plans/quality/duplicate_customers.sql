SELECT customer_id, email_key, min(customer_id) OVER w AS master_id, count(*) OVER w AS group_size
FROM (
    SELECT customer_id, CASE WHEN email LIKE '%@%' THEN lower(trim(email, ' ')) END AS email_key
    FROM customers
)
WINDOW w AS (PARTITION BY email_key, CASE WHEN email_key IS NULL THEN customer_id END)
