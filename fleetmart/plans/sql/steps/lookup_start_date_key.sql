WITH $rentals
SELECT record_no, start_date, date_key AS start_date_key
FROM rentals LEFT JOIN date_dim ON date = start_day
WHERE complete
