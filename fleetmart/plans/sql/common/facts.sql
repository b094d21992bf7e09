facts AS (
    SELECT f.*, c.customer_id, s.date AS start_date, e.date AS end_date,
           date_trunc('month', s.date)::DATE AS month_start,
           (round(total_rental_amount::VARCHAR::DECIMAL(38, 20), 2) * 100)::BIGINT AS cents
    FROM rentals_fact f
    LEFT JOIN customer_dim c ON c.customer_key = f.customer_key
    LEFT JOIN date_dim s ON s.date_key = f.start_date_key
    LEFT JOIN date_dim e ON e.date_key = f.end_date_key
)
