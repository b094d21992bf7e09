WITH $facts
SELECT make, month_start, count(*) AS rental_count,
       quantile_cont(average_daily_rental_amount, 0.1) AS p10,
       quantile_cont(average_daily_rental_amount, 0.5) AS p50,
       quantile_cont(average_daily_rental_amount, 0.9) AS p90,
       quantile_cont(average_daily_rental_amount, 0.99) AS p99
FROM facts JOIN car_dim USING (car_key)
WHERE rental_duration_days > 0 AND start_date IS NOT NULL
GROUP BY ALL
