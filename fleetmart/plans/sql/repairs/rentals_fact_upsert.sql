WITH $rentals, $placed, $keyed, $loaded,
updates AS (
    SELECT * EXCLUDE (record_no, batch_date) FROM loaded
    QUALIFY row_number() OVER (
        PARTITION BY rental_id
        ORDER BY record_no DESC, customer_key DESC, car_key DESC,
                 pickup_location_key DESC, dropoff_location_key DESC,
                 start_date_key DESC, end_date_key DESC) = 1
)
SELECT *, 'kept' AS action FROM rentals_fact ANTI JOIN updates USING (rental_id)
UNION ALL
SELECT *, CASE WHEN rental_id IN (SELECT rental_id FROM rentals_fact) THEN 'replaced' ELSE 'inserted' END
FROM updates
