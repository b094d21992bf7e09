WITH $file_records,
$file_rentals
SELECT file_name, batch_date, false AS corrupt, * EXCLUDE (file_name, batch_date) FROM file_rentals
UNION ALL BY NAME
SELECT file_name, batch_date, true AS corrupt FROM checked_files WHERE NOT sound
