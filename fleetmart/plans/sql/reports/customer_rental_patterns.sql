SELECT name, count(*) AS rental_count, avg(rental_duration_days) AS avg_duration
FROM rentals_fact JOIN customer_dim USING (customer_key)
WHERE is_current
GROUP BY ALL
