WITH $rentals, $placed, $keyed, $loaded
SELECT * EXCLUDE (record_no, batch_date) FROM loaded ORDER BY ALL LIMIT 5
