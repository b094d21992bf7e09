WITH $rentals, $placed, $keyed
SELECT record_no, customer_key, car_key, pickup_location_key, dropoff_location_key,
       start_date_key, end_date_key
FROM keyed
WHERE resolved
