WITH $rentals, $placed, $keyed, $loaded
SELECT d.date AS start_date, pickup_location_key, count(*) AS rental_count,
       sum(total_rental_amount) AS total_revenue, max(batch_date) AS last_batch_date
FROM (SELECT * FROM rentals_fact UNION ALL BY NAME SELECT * FROM loaded) f
JOIN date_dim d ON d.date_key = f.start_date_key
GROUP BY ALL
