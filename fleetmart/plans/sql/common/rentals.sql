rentals AS (
    SELECT *,
           rental_id IS NOT NULL AND customer_id IS NOT NULL
               AND make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
               AND start_date IS NOT NULL AND end_date IS NOT NULL
               AND pickup_location IS NOT NULL AND dropoff_location IS NOT NULL
               AND amount IS NOT NULL AND quantity IS NOT NULL AS complete,
           CASE WHEN TRY_CAST(start_date AS DATE)::VARCHAR = start_date AND length(start_date) = 10
                THEN TRY_CAST(start_date AS DATE) END AS start_day,
           CASE WHEN TRY_CAST(end_date AS DATE)::VARCHAR = end_date AND length(end_date) = 10
                THEN TRY_CAST(end_date AS DATE) END AS end_day,
           (end_day - start_day)::INTEGER AS rental_duration_days,
           amount * quantity AS total_rental_amount,
           CASE WHEN rental_duration_days > 0
                THEN round((total_rental_amount / rental_duration_days)::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE
                ELSE 0 END AS average_daily_rental_amount,
           coalesce(rental_duration_days > 7, false) AS is_long_rental
    FROM (
        SELECT record_no, batch_date, rental_id, customer_id, car.make, car.model, car.year,
               rental_period.start_date, rental_period.end_date,
               rental_location.pickup_location, rental_location.dropoff_location, amount, quantity
        FROM rental_feed
    )
)
