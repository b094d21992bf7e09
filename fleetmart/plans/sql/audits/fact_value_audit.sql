WITH $facts
SELECT rental_id, rule, count(*) AS fact_rows
FROM (
    SELECT rental_id, unnest([
        CASE WHEN amount <= 0 THEN 'amount_not_positive' END,
        CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
        CASE WHEN rental_duration_days < 0 THEN 'negative_duration' END,
        CASE WHEN rental_duration_days != end_date - start_date THEN 'wrong_duration' END,
        CASE WHEN abs(total_rental_amount - amount * quantity) > 0.006 THEN 'wrong_total' END,
        CASE WHEN abs(average_daily_rental_amount
                      - if(rental_duration_days > 0, total_rental_amount / rental_duration_days, 0)) > 0.006
             THEN 'wrong_daily' END,
        CASE WHEN is_long_rental != (rental_duration_days > 7) THEN 'wrong_long_flag' END]) AS rule
    FROM facts
)
WHERE rule IS NOT NULL
GROUP BY ALL
