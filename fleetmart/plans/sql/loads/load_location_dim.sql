SELECT *, false AS inserted FROM location_dim
UNION ALL
SELECT (SELECT coalesce(max(location_key), 0) FROM location_dim) + row_number() OVER (ORDER BY location_id),
       location_id, location_name, true
FROM location_list l
WHERE location_id NOT IN (SELECT location_id FROM location_dim)
  AND record_no = (SELECT max(record_no) FROM location_list WHERE location_id = l.location_id)
