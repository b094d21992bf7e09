WITH $facts,
days AS (
    SELECT location_key, date, coalesce(sum(cents), 0)::BIGINT AS revenue_cents
    FROM (SELECT location_key, unnest((SELECT list(DISTINCT date) FROM date_dim)) AS date FROM location_dim)
    LEFT JOIN facts ON pickup_location_key = location_key AND start_date = date
    GROUP BY ALL
)
SELECT *,
       (sum(revenue_cents) OVER (w RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS cents_7d,
       (sum(revenue_cents) OVER (w RANGE INTERVAL 27 DAYS PRECEDING))::BIGINT AS cents_28d,
       (sum(revenue_cents) OVER (PARTITION BY location_key, year(date) ORDER BY date))::BIGINT
           AS cents_year_to_date
FROM days
WINDOW w AS (PARTITION BY location_key ORDER BY date)
