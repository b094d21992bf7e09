SELECT *, false AS inserted FROM car_dim
UNION ALL
SELECT (SELECT coalesce(max(car_key), 0) FROM car_dim) + row_number() OVER (ORDER BY car_id),
       car_id, make, model, year, true
FROM car_list l
WHERE car_id NOT IN (SELECT car_id FROM car_dim)
  AND record_no = (SELECT max(record_no) FROM car_list WHERE car_id = l.car_id)
