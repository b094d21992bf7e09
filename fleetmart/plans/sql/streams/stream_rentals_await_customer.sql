WITH $rentals,
early AS (
    SELECT record_no, rental_id, customer_id, batch_date,
           (SELECT min(batch_date) FROM customer_feed WHERE customer_id = r.customer_id) AS arrival,
           greatest((SELECT max(batch_date) FROM customer_feed),
                    (SELECT max(batch_date) FROM rental_feed)) AS today
    FROM rentals r
    WHERE complete AND customer_id NOT IN (SELECT customer_id FROM customer_dim WHERE is_current)
)
SELECT record_no, rental_id, customer_id, batch_date,
       CASE WHEN arrival - batch_date <= 3 THEN 'released'
            WHEN today - batch_date >= 3 THEN 'expired'
            ELSE 'waiting' END AS status,
       CASE WHEN arrival - batch_date <= 3 THEN arrival END AS released_on
FROM early
WHERE arrival IS NULL OR arrival > batch_date
