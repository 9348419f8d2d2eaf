-- uses: folder_cities, declared_fields
WITH stored AS (
    SELECT 'Stop_and_Search' AS data_type, file_name, to_json(search) AS record FROM stop_searches search
)
SELECT
    city,
    path AS field,
    count(*) AS row_count,
    count(*) FILTER ((record ->> ('$.' || path)) IS NULL) AS null_count,
    count(*) FILTER (trim(record ->> ('$.' || path), ' ') = '') AS blank_count
FROM stored
JOIN declared_fields USING (data_type)
LEFT JOIN folder_cities USING (file_name)
WHERE kind <> 'object' AND path <> 'ingestion_time'
GROUP BY city, path
