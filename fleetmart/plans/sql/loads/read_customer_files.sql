WITH $file_customers
SELECT * EXCLUDE (position) FROM file_customers
