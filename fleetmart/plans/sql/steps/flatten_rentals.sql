SELECT record_no, batch_date, rental_id, customer_id, car.*, rental_period.*, rental_location.*,
       amount, quantity
FROM rental_feed
