SELECT date AS snapshot_date, customer_id, customer_key, name, email, phone,
       count(*) OVER (PARTITION BY date, customer_id) AS valid_versions
FROM customer_dim
JOIN date_dim ON effective_date <= date::TIMESTAMP AND (end_date IS NULL OR end_date > date::TIMESTAMP)
WHERE date = date_trunc('quarter', date)
QUALIFY row_number() OVER (
    PARTITION BY date, customer_id ORDER BY effective_date DESC, customer_key DESC) = 1
