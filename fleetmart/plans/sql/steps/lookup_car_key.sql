WITH $rentals
SELECT record_no, make, model, year, car_key
FROM rentals LEFT JOIN car_dim USING (make, model, year)
WHERE complete
