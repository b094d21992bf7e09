WITH $rentals
SELECT record_no, total_rental_amount, rental_duration_days, average_daily_rental_amount
FROM rentals
WHERE complete
