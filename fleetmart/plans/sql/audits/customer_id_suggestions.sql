WITH known AS (SELECT DISTINCT customer_id FROM customer_dim WHERE is_current),
unmatched AS (
    SELECT customer_id AS delivered_id, count(*) AS records
    FROM rental_feed ANTI JOIN known USING (customer_id)
    GROUP BY customer_id
)
SELECT delivered_id, records, min(customer_id) AS customer_id, count(*) AS candidates
FROM unmatched JOIN known ON lower(trim(customer_id, ' ')) = lower(trim(delivered_id, ' '))
GROUP BY delivered_id, records
