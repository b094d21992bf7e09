WITH locations AS (
    SELECT * FROM location_list WHERE location_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY location_id)
),
cars AS (
    SELECT * FROM car_list WHERE car_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY car_id)
),
declared (table_name, data_type, column_names) AS (VALUES
    ('location_dim', 'bigint', ['location_key']),
    ('location_dim', 'string', ['location_id', 'location_name']),
    ('car_dim', 'bigint', ['car_key']),
    ('car_dim', 'string', ['car_id', 'make', 'model']),
    ('car_dim', 'int', ['year']),
    ('date_dim', 'bigint', ['date_key']),
    ('date_dim', 'date', ['date']),
    ('date_dim', 'int', ['year', 'month', 'day', 'quarter']),
    ('customer_dim', 'bigint', ['customer_key']),
    ('customer_dim', 'string', ['customer_id', 'name', 'email', 'phone']),
    ('customer_dim', 'timestamp_ntz', ['effective_date', 'end_date']),
    ('customer_dim', 'boolean', ['is_current']),
    ('rentals_fact', 'string', ['rental_id']),
    ('rentals_fact', 'bigint', ['customer_key', 'car_key', 'pickup_location_key',
                                'dropoff_location_key', 'start_date_key', 'end_date_key']),
    ('rentals_fact', 'double', ['amount', 'total_rental_amount', 'average_daily_rental_amount']),
    ('rentals_fact', 'int', ['quantity', 'rental_duration_days']),
    ('rentals_fact', 'boolean', ['is_long_rental'])
)
SELECT table_name, column_name, data_type,
       CASE table_name
           WHEN 'location_dim' THEN (SELECT count(*) FROM locations)
           WHEN 'car_dim' THEN (SELECT count(*) FROM cars)
           WHEN 'date_dim' THEN DATE '2025-12-31' - DATE '2023-01-01' + 1
           ELSE 0 END AS row_count,
       CASE table_name || '.' || column_name
           WHEN 'location_dim.location_name' THEN (SELECT count(*) - count(location_name) FROM locations)
           WHEN 'car_dim.make' THEN (SELECT count(*) - count(make) FROM cars)
           WHEN 'car_dim.model' THEN (SELECT count(*) - count(model) FROM cars)
           WHEN 'car_dim.year' THEN (SELECT count(*) - count(year) FROM cars)
           ELSE 0 END AS null_count
FROM (SELECT table_name, data_type, unnest(column_names) AS column_name FROM declared)
