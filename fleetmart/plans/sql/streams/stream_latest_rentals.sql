WITH $rentals
SELECT rental_id, record_no, customer_id, start_date, end_date, pickup_location, amount, quantity,
       count(*) OVER w AS deliveries, min(batch_date) OVER w AS first_batch_date
FROM rentals
WHERE complete
WINDOW w AS (PARTITION BY rental_id)
QUALIFY record_no = max(record_no) OVER w
