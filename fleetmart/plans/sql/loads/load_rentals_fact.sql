WITH $rentals, $placed, $keyed, $loaded
SELECT * EXCLUDE (record_no) FROM loaded
