WITH $facts,
steps AS (
    SELECT lag(make) OVER w AS from_make, make AS to_make, start_date - lag(start_date) OVER w AS gap
    FROM (
        SELECT DISTINCT customer_id, start_date, rental_id, make
        FROM facts JOIN car_dim USING (car_key)
        WHERE customer_id IS NOT NULL AND start_date IS NOT NULL AND make IS NOT NULL
    )
    WINDOW w AS (PARTITION BY customer_id ORDER BY start_date, rental_id, make)
)
SELECT from_make, to_make, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_make) AS share, avg(gap) AS avg_gap_days
FROM steps
WHERE from_make IS NOT NULL
GROUP BY from_make, to_make
