WITH $rentals, $placed, $keyed
SELECT batch_date, count(*) AS rows_read, count(*) FILTER (NOT complete) AS rows_invalid,
       count(*) FILTER (complete) AS rows_valid,
       (SELECT count(*) FROM rentals LEFT JOIN car_dim USING (make, model, year)
        WHERE complete AND batch_date = r.batch_date) AS rows_after_car,
       (SELECT count(*) FROM keyed WHERE batch_date = r.batch_date) AS rows_after_lookups,
       (SELECT count(*) FROM keyed WHERE batch_date = r.batch_date AND NOT resolved) AS rows_unresolved,
       (SELECT count(*) FROM keyed WHERE batch_date = r.batch_date AND resolved) AS rows_loaded
FROM rentals r
GROUP BY batch_date
