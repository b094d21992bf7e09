WITH $rentals,
unmatched AS (
    SELECT make, model, year, count(*) AS records
    FROM rentals ANTI JOIN car_dim USING (make, model, year)
    WHERE make IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL
),
-- DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single bytes.
pairs AS (
    SELECT u.make, u.model, u.year, car_key, c.make AS suggested_make, c.model AS suggested_model,
           lower(trim(u.make, ' ') || ' ' || trim(u.model, ' ')) AS a,
           lower(trim(c.make, ' ') || ' ' || trim(c.model, ' ')) AS b,
           array_to_string(list_distinct(string_split(a || b, '')), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM unmatched u JOIN car_dim c ON c.year = u.year
    WHERE abs(length(a) - length(b)) <= 2
),
nearest AS (
    SELECT *, levenshtein(translate(a, alphabet, bytes), translate(b, alphabet, bytes))::INTEGER AS distance
    FROM pairs
    WHERE distance <= 2
    QUALIFY row_number() OVER (PARTITION BY make, model, year ORDER BY distance, car_key) = 1
)
SELECT make, model, year, records, car_key, suggested_make, suggested_model, distance
FROM unmatched LEFT JOIN nearest USING (make, model, year)
