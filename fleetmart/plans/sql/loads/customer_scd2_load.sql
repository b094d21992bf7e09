WITH $history
SELECT * EXCLUDE (opened_on, closed_on) FROM history
