SELECT year, month, count(*) AS rental_count, avg(average_daily_rental_amount) AS avg_daily_amount,
       count(*) FILTER (is_long_rental) AS long_rentals, avg(is_long_rental::INTEGER) AS long_share
FROM rentals_fact JOIN date_dim ON date_key = start_date_key
GROUP BY ALL
