WITH $file_records, $file_rentals, $file_customers
SELECT DISTINCT r.batch_date, r.rental_id, r.customer_id, c.car_key,
       p.location_key AS pickup_location_key, d.location_key AS dropoff_location_key,
       s.date_key AS start_date_key, e.date_key AS end_date_key,
       r.amount, r.quantity, r.amount * r.quantity AS total_rental_amount
FROM file_rentals r
JOIN car_dim c ON c.make = r.make AND c.model = r.model AND c.year = r.year
JOIN location_dim p ON p.location_name = r.pickup_location
JOIN location_dim d ON d.location_name = r.dropoff_location
JOIN date_dim s ON s.date::VARCHAR = r.start_date
JOIN date_dim e ON e.date::VARCHAR = r.end_date
WHERE r.rental_id IS NOT NULL AND r.amount IS NOT NULL AND r.quantity IS NOT NULL
  AND (r.customer_id IN (SELECT customer_id FROM customer_dim WHERE is_current)
       OR r.batch_date >= (SELECT min(batch_date) FROM file_customers WHERE customer_id = r.customer_id))
