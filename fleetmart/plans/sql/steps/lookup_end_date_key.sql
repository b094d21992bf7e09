WITH $rentals
SELECT record_no, end_date, date_key AS end_date_key
FROM rentals LEFT JOIN date_dim ON date = end_day
WHERE complete
