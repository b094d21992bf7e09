WITH $rentals, $placed, $keyed,
customers AS (
    SELECT customer_id FROM customer_dim WHERE is_current UNION SELECT customer_id FROM customer_feed
),
cars AS (
    SELECT make, model, year FROM car_dim
    UNION
    SELECT make, model, year FROM car_list l
    WHERE car_id NOT IN (SELECT car_id FROM car_dim)
      AND record_no = (SELECT max(record_no) FROM car_list WHERE car_id = l.car_id)
),
locations AS (
    SELECT location_name FROM location_dim
    UNION
    SELECT location_name FROM location_list l
    WHERE location_id NOT IN (SELECT location_id FROM location_dim)
      AND record_no = (SELECT max(record_no) FROM location_list WHERE location_id = l.location_id)
),
retried AS (
    SELECT DISTINCT record_no, batch_date, rental_id, total_rental_amount,
           start_date_key + end_date_key IS NOT NULL
           AND EXISTS (SELECT 1 FROM customers WHERE customer_id = k.customer_id)
           AND EXISTS (SELECT 1 FROM cars WHERE make = k.make AND model = k.model AND year = k.year)
           AND EXISTS (SELECT 1 FROM locations WHERE location_name = k.pickup_location)
           AND EXISTS (SELECT 1 FROM locations WHERE location_name = k.dropoff_location) AS recovered
    FROM keyed k
    WHERE NOT resolved
)
SELECT record_no, batch_date, rental_id, recovered,
       CASE WHEN recovered THEN total_rental_amount END AS recovered_revenue
FROM retried
