WITH $facts,
customers AS (
    SELECT customer_id, (max(max(start_date)) OVER () - max(start_date))::INTEGER AS recency_days,
           count(*) AS rental_count, sum(cents)::BIGINT AS revenue_cents
    FROM facts
    WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY rental_count) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue_cents) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM customers
