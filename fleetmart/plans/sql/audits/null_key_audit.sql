WITH $rentals, $placed, $keyed,
counts AS (
    SELECT batch_date,
           count(record_no) - count(customer_key) AS customer_key,
           count(record_no) - count(car_key) AS car_key,
           count(record_no) - count(pickup_location_key) AS pickup_location_key,
           count(record_no) - count(dropoff_location_key) AS dropoff_location_key,
           count(record_no) - count(start_date_key) AS start_date_key,
           count(record_no) - count(end_date_key) AS end_date_key
    FROM (SELECT DISTINCT batch_date FROM rentals)
    LEFT JOIN keyed USING (batch_date)
    GROUP BY batch_date
)
UNPIVOT counts ON COLUMNS(* EXCLUDE (batch_date)) INTO NAME key_name VALUE null_count
