SELECT customer_id,
       (SELECT coalesce(max(customer_key), 0) FROM customer_dim)
           + row_number() OVER (ORDER BY customer_id) AS customer_key,
       min(batch_date) AS first_seen, bool_and(from_rental) AS inferred
FROM (
    SELECT customer_id, batch_date, false AS from_rental FROM customer_feed
    UNION ALL
    SELECT customer_id, batch_date, true FROM rental_feed
)
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_dim)
GROUP BY customer_id
