WITH RECURSIVE people AS (
    SELECT customer_id, email, phone FROM customer_dim
    UNION
    SELECT customer_id, email, phone FROM customer_feed WHERE customer_id IS NOT NULL
),
contacts AS (
    SELECT *
    FROM (
        SELECT customer_id, lower(trim(email, ' ')) AS contact FROM people WHERE contains(email, '@')
        UNION
        SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM people
        WHERE length(digits) >= 7
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
),
reached (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM people
    UNION
    SELECT r.customer_id, b.customer_id
    FROM reached r
    JOIN contacts a ON a.customer_id = r.other_id
    JOIN contacts b ON b.contact = a.contact
)
SELECT customer_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY customer_id
