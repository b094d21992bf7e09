WITH delivered AS (
    SELECT * FROM customer_feed WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY batch_date DESC, record_no DESC) = 1
),
kept AS (
    SELECT * FROM customer_dim WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY effective_date DESC, customer_key DESC) = 1
)
SELECT customer_id,
       CASE WHEN [f.name, f.email, f.phone] IS DISTINCT FROM [d.name, d.email, d.phone]
            THEN 'changed' ELSE 'unchanged' END AS status,
       customer_key,
       f.name IS DISTINCT FROM d.name AS name_changed,
       f.email IS DISTINCT FROM d.email AS email_changed,
       f.phone IS DISTINCT FROM d.phone AS phone_changed
FROM delivered f JOIN kept d USING (customer_id)
UNION ALL BY NAME
SELECT customer_id, 'new' AS status FROM delivered ANTI JOIN kept USING (customer_id)
UNION ALL BY NAME
SELECT customer_id, 'absent' AS status, customer_key FROM kept ANTI JOIN delivered USING (customer_id)
