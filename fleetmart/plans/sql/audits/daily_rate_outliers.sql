WITH rates AS (
    SELECT rental_id, car_key, amount / rental_duration_days AS daily_rate
    FROM rentals_fact
    WHERE amount > 0 AND rental_duration_days > 0
),
medians AS (
    SELECT car_key, list_sort(list(daily_rate))[(count(*) + 1) // 2] AS median_rate
    FROM rates
    GROUP BY car_key
),
deviations AS (
    SELECT car_key, median_rate,
           list_sort(list(abs(daily_rate - median_rate)))[(count(*) + 1) // 2] AS median_deviation
    FROM rates JOIN medians USING (car_key)
    GROUP BY car_key, median_rate
)
SELECT rental_id, car_key, daily_rate, median_rate, median_deviation
FROM rates JOIN deviations USING (car_key)
WHERE median_deviation > 0 AND abs(daily_rate - median_rate) > 6 * median_deviation
