WITH $facts
SELECT *, rental_time_key IS DISTINCT FROM loaded_key AS differs
FROM (
    SELECT rental_id, customer_id, start_date, customer_key AS loaded_key,
           (SELECT v.customer_key FROM customer_dim v
            WHERE v.customer_id = f.customer_id AND v.effective_date::DATE <= f.start_date
            ORDER BY v.effective_date DESC, v.customer_key DESC
            LIMIT 1) AS rental_time_key
    FROM facts f
    WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
)
