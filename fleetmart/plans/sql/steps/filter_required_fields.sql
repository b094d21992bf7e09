WITH $rentals
SELECT record_no, batch_date, rental_id, customer_id, make, model, year, start_date, end_date,
       pickup_location, dropoff_location, amount, quantity
FROM rentals
WHERE complete
