WITH $rentals
SELECT record_no, r.customer_id, customer_key
FROM rentals r LEFT JOIN customer_dim c ON c.customer_id = r.customer_id AND c.is_current
WHERE complete
