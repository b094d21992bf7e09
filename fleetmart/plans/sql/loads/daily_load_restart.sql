WITH $rentals, $placed, $history, $daily_facts, $ledger
SELECT * FROM ledger
