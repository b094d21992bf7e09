WITH $rentals, $placed, $keyed
SELECT record_no, batch_date, rental_id, 'invalid' AS stage,
       concat_ws(',',
           CASE WHEN rental_id IS NULL THEN 'rental_id' END,
           CASE WHEN customer_id IS NULL THEN 'customer_id' END,
           CASE WHEN make IS NULL THEN 'make' END,
           CASE WHEN model IS NULL THEN 'model' END,
           CASE WHEN year IS NULL THEN 'year' END,
           CASE WHEN start_date IS NULL THEN 'start_date' END,
           CASE WHEN end_date IS NULL THEN 'end_date' END,
           CASE WHEN pickup_location IS NULL THEN 'pickup_location' END,
           CASE WHEN dropoff_location IS NULL THEN 'dropoff_location' END,
           CASE WHEN amount IS NULL THEN 'amount' END,
           CASE WHEN quantity IS NULL THEN 'quantity' END) AS reasons
FROM rentals
WHERE NOT complete
UNION
SELECT record_no, batch_date, rental_id, 'unresolved',
       concat_ws(',',
           CASE WHEN customer_key IS NULL THEN 'customer' END,
           CASE WHEN car_key IS NULL THEN 'car' END,
           CASE WHEN pickup_location_key IS NULL THEN 'pickup_location' END,
           CASE WHEN dropoff_location_key IS NULL THEN 'dropoff_location' END,
           CASE WHEN start_date_key IS NULL THEN 'start_date' END,
           CASE WHEN end_date_key IS NULL THEN 'end_date' END)
FROM keyed
WHERE NOT resolved
