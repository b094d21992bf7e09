WITH $rentals, $placed, $keyed, $loaded
SELECT * FROM rentals_fact
UNION ALL
SELECT * EXCLUDE (record_no, batch_date) FROM loaded
