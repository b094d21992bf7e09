WITH $facts, $days_out
SELECT pickup_location_key, date, count(*) AS open_rentals, sum(quantity)::BIGINT AS cars_out
FROM days_out SEMI JOIN date_dim USING (date)
GROUP BY ALL
