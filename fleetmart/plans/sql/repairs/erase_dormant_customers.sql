WITH $facts,
active AS (
    SELECT customer_id FROM customer_dim WHERE effective_date >= TIMESTAMP '2024-02-22'
    UNION SELECT customer_id FROM facts WHERE start_date >= DATE '2024-02-22' OR end_date >= DATE '2024-02-22'
    UNION SELECT customer_id FROM customer_feed
    UNION SELECT customer_id FROM rental_feed
)
SELECT * REPLACE (if(erased, NULL, name) AS name, if(erased, NULL, email) AS email,
                  if(erased, NULL, phone) AS phone)
FROM (
    SELECT *, NOT EXISTS (SELECT 1 FROM active a WHERE a.customer_id = d.customer_id) AS erased
    FROM customer_dim d
)
