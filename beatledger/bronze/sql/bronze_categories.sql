-- uses: new_lines
SELECT DISTINCT record ->> '$.url' AS url, record ->> '$.name' AS name, ingestion_time, file_name
FROM new_lines
WHERE data_type = 'Crime_Categories' AND reason IS NULL
