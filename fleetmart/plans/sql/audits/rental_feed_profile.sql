WITH $rentals,
cells AS (
    SELECT batch_date,
           unnest(['rental_id', 'customer_id', 'make', 'model', 'year', 'start_date', 'end_date',
                   'pickup_location', 'dropoff_location', 'amount', 'quantity']) AS field,
           unnest([rental_id, customer_id, make, model, year::VARCHAR, start_date, end_date,
                   pickup_location, dropoff_location, if(amount = 0, '0', amount::VARCHAR),
                   quantity::VARCHAR]) AS value
    FROM rentals
)
SELECT batch_date, field, sum(n)::BIGINT AS records,
       sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
       sum(if(trim(value, ' ') = '', n, 0))::BIGINT AS blank_count,
       count(value) AS distinct_count, max(if(value IS NULL, 0, n)) AS top_count
FROM (SELECT *, count(*) AS n FROM cells GROUP BY ALL)
GROUP BY ALL
