WITH $file_customers
SELECT * FROM file_customers
