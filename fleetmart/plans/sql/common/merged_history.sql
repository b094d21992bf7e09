inserted AS (
    SELECT (SELECT coalesce(max(customer_key), 0) FROM customer_dim)
               + row_number() OVER (ORDER BY batch_date, customer_id, record_no) AS customer_key,
           customer_id, name, email, phone, batch_date::TIMESTAMP AS effective_date,
           true AS is_current, batch_date AS opened_on
    FROM customer_feed
    WHERE customer_id IS NOT NULL
),
merged_versions AS (
    SELECT v.*,
           (SELECT min(f.batch_date) FROM customer_feed f
            WHERE v.is_current AND f.customer_id = v.customer_id
              AND (v.opened_on IS NULL OR f.batch_date > v.opened_on)
              AND (f.name != v.name OR f.email != v.email OR f.phone != v.phone)) AS closed_on
    FROM (SELECT * FROM customer_dim UNION ALL BY NAME SELECT * FROM inserted) v
),
merged_history AS (
    SELECT * REPLACE (coalesce(closed_on::TIMESTAMP, end_date) AS end_date,
                      is_current AND closed_on IS NULL AS is_current)
    FROM merged_versions
)
