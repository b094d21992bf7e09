SELECT make, model, year, count(*) AS rental_count, sum(total_rental_amount) AS total_revenue
FROM rentals_fact JOIN car_dim USING (car_key)
GROUP BY ALL
