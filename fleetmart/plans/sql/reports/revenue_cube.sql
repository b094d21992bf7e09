WITH $facts
SELECT grouping(location_name, make, start_year)::INTEGER AS level, location_name, make, start_year,
       count(*) AS rental_count, sum(total_rental_amount) AS total_revenue,
       count(DISTINCT customer_id) AS customers
FROM (SELECT *, year(start_date)::INTEGER AS start_year FROM facts WHERE start_date IS NOT NULL)
JOIN car_dim USING (car_key)
JOIN location_dim ON location_key = pickup_location_key
GROUP BY CUBE (location_name, make, start_year)
HAVING count(*) > 0
