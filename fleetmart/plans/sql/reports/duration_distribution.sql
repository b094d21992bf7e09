SELECT rental_duration_days, count(*) AS rental_count, sum(total_rental_amount) AS total_revenue
FROM rentals_fact
GROUP BY ALL
