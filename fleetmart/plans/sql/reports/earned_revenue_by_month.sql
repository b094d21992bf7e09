WITH $facts,
rented AS (
    SELECT row_number() OVER () AS fact_no, pickup_location_key, start_date, total_rental_amount,
           greatest(end_date - start_date, 1) AS days
    FROM facts
    WHERE start_date IS NOT NULL AND end_date IS NOT NULL
)
SELECT pickup_location_key, date_trunc('month', date)::DATE AS month_start,
       count(DISTINCT fact_no) AS rental_count, count(*) AS rental_days,
       sum(total_rental_amount / days) AS earned_revenue
FROM (SELECT *, start_date + unnest(range(days))::INTEGER AS date FROM rented)
GROUP BY ALL
