WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY pickup_location_key) AS customers
    FROM (SELECT DISTINCT customer_id, pickup_location_key FROM rentals_fact JOIN customer_dim USING (customer_key))
)
SELECT a.pickup_location_key AS location_a, b.pickup_location_key AS location_b,
       count(*) AS shared_customers, a.customers AS customers_a, b.customers AS customers_b,
       count(*) / (a.customers + b.customers - count(*)) AS jaccard
FROM visits a
JOIN visits b ON a.customer_id = b.customer_id AND a.pickup_location_key < b.pickup_location_key
GROUP BY location_a, location_b, a.customers, b.customers
