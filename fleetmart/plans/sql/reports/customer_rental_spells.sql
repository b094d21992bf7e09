WITH $facts,
bookings AS (
    SELECT DISTINCT customer_id, rental_id, start_date, end_date
    FROM facts
    WHERE customer_id IS NOT NULL AND end_date >= start_date
),
beginnings AS (
    SELECT DISTINCT customer_id, start_date AS spell_start
    FROM bookings b
    WHERE NOT EXISTS (
        SELECT 1 FROM bookings
        WHERE customer_id = b.customer_id AND start_date < b.start_date AND end_date >= b.start_date)
)
SELECT b.customer_id, spell_start, max(end_date) AS spell_end, count(*) AS bookings,
       (max(end_date) - spell_start)::INTEGER AS spell_days, max(end_date) - spell_start > 7 AS is_long_spell
FROM bookings b
ASOF JOIN beginnings s ON s.customer_id = b.customer_id AND b.start_date >= s.spell_start
GROUP BY b.customer_id, spell_start
