counted AS (
    SELECT * FROM customer_feed
    WHERE customer_id IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (PARTITION BY customer_id, batch_date)
),
opened AS (
    SELECT (SELECT coalesce(max(customer_key), 0) FROM customer_dim)
               + row_number() OVER (ORDER BY batch_date, customer_id) AS customer_key,
           customer_id, name, email, phone, batch_date::TIMESTAMP AS effective_date,
           NULL::TIMESTAMP AS end_date, true AS is_current, batch_date AS opened_on
    FROM (
        SELECT *, lag([name, email, phone]) OVER (PARTITION BY customer_id ORDER BY batch_date) AS before
        FROM counted
    ) f
    WHERE [name, email, phone] IS DISTINCT FROM before
      AND (before IS NOT NULL OR NOT EXISTS (
              SELECT 1 FROM customer_dim d
              WHERE d.is_current AND d.customer_id = f.customer_id
                AND [d.name, d.email, d.phone] IS NOT DISTINCT FROM [f.name, f.email, f.phone]))
),
versions AS (
    SELECT v.*,
           (SELECT min(f.batch_date) FROM counted f
            WHERE v.is_current AND f.customer_id = v.customer_id
              AND (v.opened_on IS NULL OR f.batch_date > v.opened_on)
              AND [f.name, f.email, f.phone] IS DISTINCT FROM [v.name, v.email, v.phone]) AS closed_on
    FROM (SELECT * FROM customer_dim UNION ALL BY NAME SELECT * FROM opened) v
),
history AS (
    SELECT * REPLACE (coalesce(closed_on::TIMESTAMP, end_date) AS end_date,
                      is_current AND closed_on IS NULL AS is_current)
    FROM versions
)
