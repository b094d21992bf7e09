WITH named AS (
    SELECT 'customer_dim' AS table_name, customer_key AS missing_key, total_rental_amount FROM rentals_fact
    UNION ALL SELECT 'car_dim', car_key, total_rental_amount FROM rentals_fact
    UNION ALL SELECT 'location_dim', unnest(list_distinct([pickup_location_key, dropoff_location_key])),
                     total_rental_amount FROM rentals_fact
    UNION ALL SELECT 'date_dim', unnest(list_distinct([start_date_key, end_date_key])),
                     total_rental_amount FROM rentals_fact
),
present (table_name, missing_key) AS (
    SELECT 'customer_dim', customer_key FROM customer_dim
    UNION ALL SELECT 'car_dim', car_key FROM car_dim
    UNION ALL SELECT 'location_dim', location_key FROM location_dim
    UNION ALL SELECT 'date_dim', date_key FROM date_dim
)
SELECT table_name, missing_key,
       CASE WHEN table_name != 'date_dim' THEN 'UNKNOWN-' || missing_key
            WHEN missing_key BETWEEN 10000000 AND 99999999
            THEN try_strptime(missing_key::VARCHAR, '%Y%m%d')::DATE::VARCHAR END AS added_as,
       count(*) AS fact_rows, sum(total_rental_amount) AS revenue
FROM named ANTI JOIN present USING (table_name, missing_key)
GROUP BY table_name, missing_key
