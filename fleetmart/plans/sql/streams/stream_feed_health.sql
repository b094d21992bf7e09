WITH $rentals
SELECT *, records >= 20 AND (incomplete + bad_dates) * 10 > records AS alert
FROM (
    SELECT batch_date, pickup_location, count(*) AS records, count(*) FILTER (NOT complete) AS incomplete,
           count(*) FILTER (complete AND coalesce(rental_duration_days < 0, true)) AS bad_dates
    FROM rentals
    GROUP BY ALL
)
