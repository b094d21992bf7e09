WITH $rentals
SELECT *, variants > 1 AS conflicting
FROM (
    SELECT 'rental' AS feed, rental_id AS business_id, min(batch_date) AS first_batch_date,
           count(*) AS records,
           count(DISTINCT (customer_id, make, model, year, start_date, end_date, pickup_location,
                           dropoff_location, amount, quantity)) AS variants,
           max(record_no) AS last_record_no
    FROM rentals
    GROUP BY rental_id
    UNION ALL
    SELECT 'customer', customer_id, batch_date, count(*), count(DISTINCT (name, email, phone)), max(record_no)
    FROM customer_feed
    GROUP BY customer_id, batch_date
)
WHERE business_id IS NOT NULL AND records > 1
