WITH $rentals
SELECT record_no, start_date, end_date, start_day, end_day FROM rentals WHERE complete
