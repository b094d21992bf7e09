WITH $rentals
SELECT record_no, dropoff_location, location_key AS dropoff_location_key
FROM rentals LEFT JOIN location_dim ON location_name = dropoff_location
WHERE complete
