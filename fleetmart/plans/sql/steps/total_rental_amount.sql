WITH $rentals
SELECT record_no, amount, quantity, total_rental_amount FROM rentals WHERE complete
