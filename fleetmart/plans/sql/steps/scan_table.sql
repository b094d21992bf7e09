SELECT * FROM rentals_fact
