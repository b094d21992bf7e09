WITH $facts,
models AS (
    SELECT pickup_location_key, date_trunc('quarter', start_date)::DATE AS quarter_start, make, model,
           count(*) AS rental_count, sum(cents)::BIGINT AS revenue_cents
    FROM facts JOIN car_dim USING (car_key)
    WHERE start_date IS NOT NULL AND make IS NOT NULL AND model IS NOT NULL
    GROUP BY ALL
)
SELECT pickup_location_key, quarter_start,
       (row_number() OVER (PARTITION BY pickup_location_key, quarter_start
                           ORDER BY revenue_cents DESC, make, model))::INTEGER AS position,
       make, model, rental_count, revenue_cents
FROM models
QUALIFY position <= 3
