WITH $facts,
rented AS (
    SELECT *, count(*) OVER (PARTITION BY customer_id, pickup_location_key) AS visits
    FROM facts
    WHERE start_date IS NOT NULL
),
customers AS (
    SELECT customer_id, name FROM customer_dim
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, customer_key DESC) = 1
)
SELECT customer_id, name, count(rental_id) AS rental_count,
       count(*) FILTER (is_long_rental) AS long_rentals, coalesce(sum(cents), 0)::BIGINT AS revenue_cents,
       avg(rental_duration_days) AS avg_duration, min(start_date) AS first_start, max(start_date) AS last_start,
       first(pickup_location_key ORDER BY visits DESC, pickup_location_key) AS usual_location_key
FROM customers LEFT JOIN rented USING (customer_id)
GROUP BY customer_id, name
