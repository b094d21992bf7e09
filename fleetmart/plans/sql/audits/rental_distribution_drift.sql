WITH $rentals,
sides AS (
    SELECT batch_date, make, pickup_location, amount, quantity, rental_duration_days FROM rentals
    UNION ALL
    SELECT NULL, make, location_name, amount, quantity, rental_duration_days
    FROM rentals_fact LEFT JOIN car_dim USING (car_key)
    LEFT JOIN location_dim ON location_key = pickup_location_key
),
cells AS (
    SELECT batch_date, field, word, number, count(word) + count(number) AS n
    FROM (
        SELECT batch_date, unnest(['make', 'pickup_location', 'amount', 'quantity', 'duration']) AS field,
               unnest([make, pickup_location]) AS word,
               unnest([NULL, NULL, amount, quantity, rental_duration_days]) AS number
        FROM sides
    )
    GROUP BY ALL
),
paired AS (
    SELECT d.batch_date, field, word, number,
           sum(if(c.batch_date IS NULL, 0, n)) AS fed, sum(if(c.batch_date IS NULL, n, 0)) AS kept
    FROM (SELECT DISTINCT batch_date FROM rental_feed) d
    JOIN cells c ON c.batch_date IS NULL OR c.batch_date = d.batch_date
    GROUP BY ALL
),
gaps AS (
    SELECT *, sum(gap) OVER (PARTITION BY batch_date, field ORDER BY number) AS running
    FROM (
        SELECT *, fed / nullif(sum(fed) OVER w, 0) - kept / nullif(sum(kept) OVER w, 0) AS gap
        FROM paired WINDOW w AS (PARTITION BY batch_date, field)
    )
)
SELECT batch_date, field, sum(fed)::BIGINT AS feed_values, sum(kept)::BIGINT AS stored_values,
       if(field IN ('make', 'pickup_location'), sum(abs(gap)) / 2, max(abs(running))) AS distance
FROM gaps
GROUP BY batch_date, field
