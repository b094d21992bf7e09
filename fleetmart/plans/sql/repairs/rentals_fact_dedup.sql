SELECT *, count(*) OVER (PARTITION BY rental_id) AS copies
FROM rentals_fact
QUALIFY row_number() OVER (
    PARTITION BY rental_id
    ORDER BY customer_key DESC, car_key DESC, pickup_location_key DESC, dropoff_location_key DESC,
             start_date_key DESC, end_date_key DESC, amount DESC, quantity DESC,
             rental_duration_days DESC, total_rental_amount DESC, average_daily_rental_amount DESC,
             is_long_rental DESC) = 1
