daily_facts AS (
    SELECT p.batch_date, p.customer_id, h.effective_date, rental_id, customer_key, car_key,
           pickup_location_key, dropoff_location_key, start_date_key, end_date_key, amount, quantity,
           rental_duration_days, total_rental_amount, average_daily_rental_amount, is_long_rental
    FROM placed p
    JOIN history h ON h.customer_id = p.customer_id
    WHERE (h.opened_on IS NULL OR h.opened_on <= p.batch_date)
      AND (h.is_current OR h.closed_on > p.batch_date)
      AND car_key + pickup_location_key + dropoff_location_key + start_date_key + end_date_key IS NOT NULL
)
