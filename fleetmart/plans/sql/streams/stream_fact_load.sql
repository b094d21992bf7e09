WITH $rentals, $placed, $keyed, $loaded
SELECT * FROM loaded
