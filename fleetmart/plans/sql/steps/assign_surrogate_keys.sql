WITH $history
SELECT customer_key, customer_id, opened_on FROM opened
