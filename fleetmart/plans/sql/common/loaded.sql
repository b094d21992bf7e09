loaded AS (
    SELECT record_no, batch_date, rental_id, customer_key, car_key, pickup_location_key,
           dropoff_location_key, start_date_key, end_date_key, amount, quantity,
           rental_duration_days, total_rental_amount, average_daily_rental_amount, is_long_rental
    FROM keyed
    WHERE resolved
)
