successions AS (
    SELECT *, row_number() OVER w > 1 AS follows, lag(end_date) OVER w AS old_end,
           lag(name) OVER w AS old_name, lag(email) OVER w AS old_email, lag(phone) OVER w AS old_phone,
           [name, email, phone] IS NOT DISTINCT FROM lag([name, email, phone]) OVER w AS redundant
    FROM customer_dim
    WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date, customer_key)
)
