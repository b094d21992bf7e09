WITH $successions,
numbered AS (
    SELECT *,
           count(*) FILTER (NOT redundant)
               OVER (PARTITION BY customer_id ORDER BY effective_date, customer_key) AS run,
           (SELECT count(*) FROM rentals_fact WHERE customer_key = s.customer_key) AS facts
    FROM successions s
),
runs AS (
    SELECT *, count(*) OVER w AS merged_rows, (sum(facts) OVER w)::BIGINT AS fact_rows
    FROM numbered
    WINDOW w AS (PARTITION BY customer_id, run)
)
SELECT customer_key, customer_id, name, email, phone, effective_date,
       lead(effective_date) OVER w AS end_date, lead(run) OVER w IS NULL AS is_current,
       merged_rows, fact_rows
FROM runs
WHERE NOT redundant
WINDOW w AS (PARTITION BY customer_id ORDER BY run)
