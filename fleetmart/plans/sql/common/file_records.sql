checked_files AS (
    SELECT file_name, batch_date,
           CASE WHEN json_valid(content) THEN content ELSE 'null' END::JSON AS document,
           json_type(document) = 'ARRAY'
               AND list_has_all(['OBJECT'], json_type(document, '$[*]')) AS sound
    FROM rental_files
),
file_records AS (
    SELECT file_name, batch_date, unnest(json_extract(document, '$[*]')) AS record,
           unnest(range(json_array_length(document)::BIGINT)) AS place
    FROM checked_files
    WHERE sound
)
