WITH $history
SELECT customer_key, customer_id, closed_on AS changed_on
FROM history
WHERE opened_on IS NULL AND closed_on IS NOT NULL
