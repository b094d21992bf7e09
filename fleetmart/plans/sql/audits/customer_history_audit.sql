WITH $successions
SELECT customer_id, count(*) AS versions, count(*) FILTER (is_current) AS current_rows,
       count(*) FILTER (old_end < effective_date) AS gap_count,
       count(*) FILTER (follows AND (old_end IS NULL OR old_end > effective_date)) AS overlap_count,
       count(*) FILTER (redundant) AS redundant_count,
       count(*) FILTER (is_current IS NULL OR is_current = (end_date IS NOT NULL)) AS flag_errors
FROM successions
GROUP BY customer_id
HAVING current_rows != 1 OR gap_count + overlap_count + redundant_count + flag_errors > 0
