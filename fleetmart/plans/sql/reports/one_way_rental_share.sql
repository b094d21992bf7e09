WITH $facts
SELECT pickup_location_key, isodow(start_date)::INTEGER AS weekday, count(*) AS rental_count,
       count(*) FILTER (one_way) AS one_way_count, avg(one_way::INTEGER) AS one_way_share,
       avg(average_daily_rental_amount) FILTER (one_way AND rental_duration_days > 0) AS one_way_daily,
       avg(average_daily_rental_amount) FILTER (NOT one_way AND rental_duration_days > 0) AS round_trip_daily
FROM (SELECT *, pickup_location_key != dropoff_location_key AS one_way FROM facts)
WHERE start_date IS NOT NULL
GROUP BY ALL
