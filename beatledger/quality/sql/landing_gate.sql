-- uses: landed_objects
SELECT
    data_type,
    file_name,
    count(record) AS records,
    count(*) FILTER (record IS NULL AND trim(json_text, ' ') <> '') AS corrupt_lines,
    count(*) FILTER (trim(json_text, ' ') = '') AS blank_lines,
    CASE
        WHEN data_type NOT IN ('Crimes', 'Stop_and_Search', 'Police_Officers', 'Crime_Categories')
            THEN 'unsupported'
        WHEN blank_lines = count(*) THEN 'empty'
        WHEN records = 0 THEN 'undecodable'
        WHEN corrupt_lines > 0 THEN 'damaged'
        ELSE 'ok'
    END AS verdict
FROM landed_objects
GROUP BY data_type, file_name
