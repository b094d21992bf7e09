WITH $rentals
SELECT record_no, rental_duration_days, is_long_rental FROM rentals WHERE complete
