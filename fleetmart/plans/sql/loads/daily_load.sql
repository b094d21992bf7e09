WITH $rentals, $placed, $history, $daily_facts
SELECT * FROM daily_facts
