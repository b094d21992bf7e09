WITH $file_records, $file_rentals
SELECT * FROM file_rentals
