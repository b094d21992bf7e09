WITH $facts,
customers AS (
    SELECT customer_id, sum(cents)::BIGINT AS revenue_cents
    FROM facts
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
    HAVING sum(cents) > 0
)
SELECT *, row_number() OVER w AS position, (sum(revenue_cents) OVER w)::BIGINT AS cumulative_cents,
       sum(revenue_cents) OVER w / sum(revenue_cents) OVER () AS cumulative_share
FROM customers
WINDOW w AS (ORDER BY revenue_cents DESC, customer_id)
