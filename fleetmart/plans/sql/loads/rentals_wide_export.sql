WITH $facts
SELECT rental_id, f.customer_id, v.name AS customer_name, make, model, c.year AS model_year,
       p.location_name AS pickup_location, d.location_name AS dropoff_location,
       start_date, f.end_date, amount, quantity, rental_duration_days, total_rental_amount,
       average_daily_rental_amount, is_long_rental, month_start AS start_month
FROM facts f
LEFT JOIN customer_dim v USING (customer_key)
LEFT JOIN car_dim c USING (car_key)
LEFT JOIN location_dim p ON p.location_key = f.pickup_location_key
LEFT JOIN location_dim d ON d.location_key = f.dropoff_location_key
