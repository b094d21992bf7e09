WITH $rentals
SELECT record_no, start_date, end_date, rental_duration_days FROM rentals WHERE complete
