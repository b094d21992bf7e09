WITH $rentals,
successions AS (
    SELECT *, lag(r) OVER (PARTITION BY rental_id ORDER BY record_no) AS was
    FROM (
        SELECT *, (round(total_rental_amount::VARCHAR::DECIMAL(38, 20), 2) * 100)::BIGINT AS cents
        FROM rentals
        WHERE complete
    ) r
)
SELECT record_no, batch_date, rental_id, was.record_no AS previous_record_no,
       concat_ws(',',
           if(customer_id != was.customer_id, 'customer_id', NULL),
           if(make != was.make, 'make', NULL),
           if(model != was.model, 'model', NULL),
           if(year != was.year, 'year', NULL),
           if(start_date != was.start_date, 'start_date', NULL),
           if(end_date != was.end_date, 'end_date', NULL),
           if(pickup_location != was.pickup_location, 'pickup_location', NULL),
           if(dropoff_location != was.dropoff_location, 'dropoff_location', NULL),
           if(amount != was.amount, 'amount', NULL),
           if(quantity != was.quantity, 'quantity', NULL)) AS changed_fields,
       cents - was.cents AS change_cents
FROM successions
WHERE changed_fields != ''
