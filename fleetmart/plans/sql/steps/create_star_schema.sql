SELECT 'location_dim' AS table_name, count(*) AS row_count FROM location_dim
UNION ALL SELECT 'car_dim', count(*) FROM car_dim
UNION ALL SELECT 'date_dim', count(*) FROM date_dim
UNION ALL SELECT 'customer_dim', count(*) FROM customer_dim
UNION ALL SELECT 'rentals_fact', count(*) FROM rentals_fact
