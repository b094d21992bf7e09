WITH $merged_history
SELECT * EXCLUDE (opened_on, closed_on) FROM merged_history
