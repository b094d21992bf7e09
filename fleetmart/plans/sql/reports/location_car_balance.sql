WITH $facts
SELECT location_key, date, sum(leaving)::BIGINT AS cars_out, sum(arriving)::BIGINT AS cars_in,
       (sum(sum(arriving) - sum(leaving)) OVER (PARTITION BY location_key ORDER BY date))::BIGINT AS balance
FROM (
    SELECT unnest([pickup_location_key, dropoff_location_key]) AS location_key,
           unnest([start_date, end_date]) AS date,
           unnest([quantity, 0]) AS leaving, unnest([0, quantity]) AS arriving
    FROM facts
    WHERE quantity > 0 AND end_date >= start_date
)
GROUP BY location_key, date
