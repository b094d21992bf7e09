WITH $rentals, $placed, $keyed,
missed (record_no, dimension, value) AS (
    SELECT record_no, 'customer', customer_id FROM keyed WHERE customer_key IS NULL
    UNION SELECT record_no, 'car', concat_ws('|', make, model, year) FROM keyed WHERE car_key IS NULL
    UNION SELECT record_no, 'location', pickup_location FROM keyed WHERE pickup_location_key IS NULL
    UNION SELECT record_no, 'location', dropoff_location FROM keyed WHERE dropoff_location_key IS NULL
    UNION SELECT record_no, 'date', start_date FROM keyed WHERE start_date_key IS NULL
    UNION SELECT record_no, 'date', end_date FROM keyed WHERE end_date_key IS NULL
)
SELECT dimension, value, count(*) AS records, sum(total_rental_amount) AS blocked_revenue,
       min(batch_date) AS first_batch_date
FROM missed JOIN rentals USING (record_no)
GROUP BY ALL
