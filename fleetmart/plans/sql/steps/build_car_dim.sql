WITH $rentals
SELECT row_number() OVER (ORDER BY make, model, year) AS car_key,
       concat_ws('|', make, model, year) AS car_id, make, model, year
FROM (SELECT DISTINCT make, model, year FROM rentals)
WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
