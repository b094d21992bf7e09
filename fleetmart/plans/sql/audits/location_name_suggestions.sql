WITH $rentals,
unmatched AS (
    SELECT name AS delivered_name, count(*) AS mentions
    FROM (SELECT unnest([pickup_location, dropoff_location]) AS name FROM rentals)
    ANTI JOIN location_dim ON location_name = name
    WHERE name IS NOT NULL
    GROUP BY name
),
-- DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single bytes.
pairs AS (
    SELECT delivered_name, location_key, location_name,
           lower(trim(delivered_name, ' ')) AS a, lower(trim(location_name, ' ')) AS b,
           array_to_string(list_distinct(string_split(a || b, '')), '') AS alphabet,
           array_to_string([chr(code::INTEGER) FOR code IN range(1, 128)], '') AS bytes
    FROM unmatched
    JOIN location_dim ON abs(length(trim(delivered_name, ' ')) - length(trim(location_name, ' '))) <= 3
),
nearest AS (
    SELECT *, levenshtein(translate(a, alphabet, bytes), translate(b, alphabet, bytes))::INTEGER AS distance
    FROM pairs
    WHERE distance <= 3
    QUALIFY row_number() OVER (PARTITION BY delivered_name ORDER BY distance, location_key) = 1
)
SELECT delivered_name, mentions, location_key, location_name, distance
FROM unmatched LEFT JOIN nearest USING (delivered_name)
