WITH $facts,
bookings AS (
    SELECT DISTINCT customer_id, rental_id, start_date, end_date FROM facts WHERE end_date > start_date
)
SELECT a.*, count(*) - 1 AS overlap_count
FROM bookings a
JOIN bookings b ON a.customer_id = b.customer_id AND a.start_date < b.end_date AND b.start_date < a.end_date
GROUP BY ALL
HAVING count(*) > 1
