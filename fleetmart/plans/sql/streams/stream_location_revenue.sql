WITH $rentals
SELECT start_day AS start_date, pickup_location,
       count(*) FILTER (NOT late) AS rental_count, sum(if(late, 0, total_rental_amount)) AS revenue,
       count(*) FILTER (late) AS late_count, sum(if(late, total_rental_amount, 0)) AS late_revenue
FROM (SELECT *, batch_date - start_day > 7 AS late FROM rentals)
WHERE complete AND start_day IS NOT NULL
GROUP BY start_day, pickup_location
