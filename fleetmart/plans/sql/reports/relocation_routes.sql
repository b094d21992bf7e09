WITH RECURSIVE established AS (
    SELECT pickup_location_key AS source, dropoff_location_key AS target,
           list_sort(list(rental_duration_days))[(count(*) + 1) // 2]::BIGINT AS days
    FROM rentals_fact
    WHERE rental_duration_days > 0 AND pickup_location_key != dropoff_location_key
      AND pickup_location_key IN (SELECT location_key FROM location_dim)
      AND dropoff_location_key IN (SELECT location_key FROM location_dim)
    GROUP BY source, target
    HAVING count(*) >= 3
),
-- Step n holds the best chains of at most n legs. It goes on while one of them has exactly n.
chains (step, source, target, days, legs) AS (
    SELECT 1, source, target, days, 1 FROM established
    UNION ALL
    SELECT c.step + 1, c.source, e.target, c.days + e.days, c.legs + e.legs
    FROM (SELECT * FROM chains QUALIFY max(legs) OVER () = step) c
    JOIN (SELECT *, 1 AS legs FROM established UNION SELECT target, target, 0, 0 FROM established) e
      ON e.source = c.target AND e.target != c.source
    QUALIFY row_number() OVER (PARTITION BY c.source, e.target ORDER BY c.days + e.days, c.legs + e.legs) = 1
)
SELECT source AS from_location_key, target AS to_location_key, days AS total_days, legs
FROM chains
QUALIFY step = max(step) OVER ()
