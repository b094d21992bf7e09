WITH $facts
SELECT grain, date_trunc(grain, start_date)::DATE AS period_start, count(*) AS rental_count,
       sum(total_rental_amount) AS total_revenue
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year']) AS grain FROM facts)
WHERE start_date IS NOT NULL
GROUP BY ALL
