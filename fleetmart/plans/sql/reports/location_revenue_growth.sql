WITH $facts,
months AS (
    SELECT pickup_location_key, month_start, sum(cents)::BIGINT AS revenue_cents
    FROM facts
    WHERE start_date IS NOT NULL
    GROUP BY ALL
)
SELECT t.*, m.revenue_cents AS previous_month_cents, y.revenue_cents AS previous_year_cents,
       CASE WHEN m.revenue_cents > 0 THEN t.revenue_cents / m.revenue_cents END AS month_ratio,
       CASE WHEN y.revenue_cents > 0 THEN t.revenue_cents / y.revenue_cents END AS year_ratio
FROM months t
LEFT JOIN months m ON m.pickup_location_key = t.pickup_location_key
                  AND m.month_start = t.month_start - INTERVAL 1 MONTH
LEFT JOIN months y ON y.pickup_location_key = t.pickup_location_key
                  AND y.month_start = t.month_start - INTERVAL 1 YEAR
