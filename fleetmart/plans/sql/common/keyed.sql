keyed AS (
    SELECT p.*, c.customer_key,
           c.customer_key + car_key + pickup_location_key + dropoff_location_key
               + start_date_key + end_date_key IS NOT NULL AS resolved
    FROM placed p
    LEFT JOIN customer_dim c ON c.customer_id = p.customer_id AND c.is_current
)
