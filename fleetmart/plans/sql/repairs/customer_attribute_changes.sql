WITH $successions
SELECT *
FROM (
    SELECT customer_key, unnest(['name', 'email', 'phone']) AS field, customer_id,
           effective_date AS changed_at, unnest([old_name, old_email, old_phone]) AS old_value,
           unnest([name, email, phone]) AS new_value
    FROM successions
    WHERE follows
)
WHERE old_value IS DISTINCT FROM new_value
