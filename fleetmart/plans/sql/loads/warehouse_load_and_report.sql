WITH $rentals, $placed, $history, $daily_facts,
every_fact AS (SELECT * FROM rentals_fact UNION ALL BY NAME SELECT * FROM daily_facts),
named AS (
    SELECT 'location' AS report, location_name AS name, total_rental_amount, rental_duration_days
    FROM every_fact JOIN location_dim ON location_key = pickup_location_key
    UNION ALL
    SELECT 'customer', name, total_rental_amount, rental_duration_days
    FROM every_fact JOIN history USING (customer_key)
    WHERE is_current
)
SELECT report, name, count(*) AS rental_count, sum(total_rental_amount) AS total_revenue,
       avg(rental_duration_days) AS avg_duration
FROM named
GROUP BY report, name
