SELECT location_name, sum(total_rental_amount) AS total_revenue
FROM rentals_fact JOIN location_dim ON location_key = pickup_location_key
GROUP BY ALL
