SELECT *
FROM (VALUES
    ('location_dim', 'primary_key', 'location_key',
     (SELECT count(*) - count(DISTINCT location_key) FROM location_dim)),
    ('car_dim', 'primary_key', 'car_key', (SELECT count(*) - count(DISTINCT car_key) FROM car_dim)),
    ('date_dim', 'primary_key', 'date_key', (SELECT count(*) - count(DISTINCT date_key) FROM date_dim)),
    ('customer_dim', 'primary_key', 'customer_key',
     (SELECT count(*) - count(DISTINCT customer_key) FROM customer_dim)),
    ('rentals_fact', 'primary_key', 'rental_id',
     (SELECT count(*) - count(DISTINCT rental_id) FROM rentals_fact)),
    ('location_dim', 'unique', 'location_id',
     (SELECT count(location_id) - count(DISTINCT location_id) FROM location_dim)),
    ('car_dim', 'unique', 'car_id', (SELECT count(car_id) - count(DISTINCT car_id) FROM car_dim)),
    ('date_dim', 'unique', 'date', (SELECT count(date) - count(DISTINCT date) FROM date_dim)),
    ('customer_dim', 'unique', 'customer_id',
     (SELECT count(customer_id) - count(DISTINCT customer_id) FROM customer_dim WHERE is_current)),
    ('location_dim', 'not_null', 'location_id', (SELECT count(*) - count(location_id) FROM location_dim)),
    ('car_dim', 'not_null', 'car_id', (SELECT count(*) - count(car_id) FROM car_dim)),
    ('date_dim', 'not_null', 'date', (SELECT count(*) - count(date) FROM date_dim)),
    ('customer_dim', 'not_null', 'customer_id', (SELECT count(*) - count(customer_id) FROM customer_dim)),
    ('rentals_fact', 'foreign_key', 'customer_key',
     (SELECT count(customer_key) FROM rentals_fact ANTI JOIN customer_dim USING (customer_key))),
    ('rentals_fact', 'foreign_key', 'car_key',
     (SELECT count(car_key) FROM rentals_fact ANTI JOIN car_dim USING (car_key))),
    ('rentals_fact', 'foreign_key', 'pickup_location_key',
     (SELECT count(pickup_location_key) FROM rentals_fact
      ANTI JOIN location_dim ON location_key = pickup_location_key)),
    ('rentals_fact', 'foreign_key', 'dropoff_location_key',
     (SELECT count(dropoff_location_key) FROM rentals_fact
      ANTI JOIN location_dim ON location_key = dropoff_location_key)),
    ('rentals_fact', 'foreign_key', 'start_date_key',
     (SELECT count(start_date_key) FROM rentals_fact ANTI JOIN date_dim ON date_key = start_date_key)),
    ('rentals_fact', 'foreign_key', 'end_date_key',
     (SELECT count(end_date_key) FROM rentals_fact ANTI JOIN date_dim ON date_key = end_date_key))
) AS checks (table_name, rule, column_name, violations)
