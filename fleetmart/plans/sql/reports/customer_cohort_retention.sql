WITH $facts,
rented AS (
    SELECT *, min(month_start) OVER (PARTITION BY customer_id) AS cohort_month
    FROM facts
    WHERE customer_id IS NOT NULL AND start_date IS NOT NULL
),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM rented GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month_start)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(total_rental_amount) AS total_revenue
FROM rented JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
