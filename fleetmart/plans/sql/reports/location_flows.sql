SELECT p.location_name AS pickup_location, d.location_name AS dropoff_location,
       count(*) AS rental_count, sum(total_rental_amount) AS total_revenue
FROM rentals_fact
JOIN location_dim p ON p.location_key = pickup_location_key
JOIN location_dim d ON d.location_key = dropoff_location_key
GROUP BY ALL
