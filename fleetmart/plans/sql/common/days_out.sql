days_out AS (
    SELECT pickup_location_key, car_key, quantity,
           start_date + unnest(range(end_date - start_date + 1))::INTEGER AS date
    FROM facts
    WHERE quantity > 0 AND end_date >= start_date
)
