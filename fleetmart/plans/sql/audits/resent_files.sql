SELECT feed, file_name, batch_date,
       first_value(file_name) OVER copies AS first_file_name,
       first_value(batch_date) OVER copies AS first_batch_date,
       length(content)::INTEGER AS characters
FROM (SELECT 'rental' AS feed, * FROM rental_files UNION ALL SELECT 'customer', * FROM customer_files)
WINDOW copies AS (PARTITION BY feed, content ORDER BY batch_date, file_name)
QUALIFY row_number() OVER copies > 1
