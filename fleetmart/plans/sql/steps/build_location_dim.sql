WITH $rentals
SELECT row_number() OVER (ORDER BY name) AS location_key, name AS location_id, name AS location_name
FROM (SELECT DISTINCT unnest([pickup_location, dropoff_location]) AS name FROM rentals)
WHERE name IS NOT NULL
