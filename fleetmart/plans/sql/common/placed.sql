placed AS (
    SELECT r.*, c.car_key,
           p.location_key AS pickup_location_key, d.location_key AS dropoff_location_key,
           s.date_key AS start_date_key, e.date_key AS end_date_key
    FROM rentals r
    LEFT JOIN car_dim c ON c.make = r.make AND c.model = r.model AND c.year = r.year
    LEFT JOIN location_dim p ON p.location_name = r.pickup_location
    LEFT JOIN location_dim d ON d.location_name = r.dropoff_location
    LEFT JOIN date_dim s ON s.date = r.start_day
    LEFT JOIN date_dim e ON e.date = r.end_day
    WHERE r.complete
)
