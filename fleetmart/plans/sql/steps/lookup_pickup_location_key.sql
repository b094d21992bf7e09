WITH $rentals
SELECT record_no, pickup_location, location_key AS pickup_location_key
FROM rentals LEFT JOIN location_dim ON location_name = pickup_location
WHERE complete
