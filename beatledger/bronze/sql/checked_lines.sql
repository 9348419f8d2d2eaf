-- uses: landed_objects, declared_fields
-- The lines of declared datasets that aren't blank, with the reason why bronze refuses them, if any.
WITH misfits AS (
    SELECT data_type, file_name, line_no
    FROM landed_objects JOIN declared_fields USING (data_type)
    WHERE CASE json_type(record, '$.' || path)
        WHEN 'OBJECT' THEN kind <> 'object'
        WHEN 'ARRAY' THEN kind <> 'array'
            OR NOT list_has_all(['OBJECT', 'NULL'], json_type(record, '$.engagement_methods[*]'))
            OR list_has_any(['OBJECT', 'ARRAY'], json_type(record, '$.engagement_methods[*].url'))
            OR list_has_any(['OBJECT', 'ARRAY'], json_type(record, '$.engagement_methods[*].description'))
            OR list_has_any(['OBJECT', 'ARRAY'], json_type(record, '$.engagement_methods[*].title'))
        WHEN 'BOOLEAN' THEN kind NOT IN ('boolean', 'scalar')
        WHEN 'VARCHAR' THEN kind <> 'scalar'
        WHEN 'DOUBLE' THEN kind <> 'scalar'
        WHEN 'BIGINT' THEN kind NOT IN ('integer', 'scalar')
        WHEN 'UBIGINT' THEN kind <> 'scalar'
            AND (kind <> 'integer' OR try_cast(record ->> ('$.' || path) AS BIGINT) IS NULL)
    END
)
SELECT
    *,
    timezone('UTC', try_cast(record ->> '$.ingestion_time' AS TIMESTAMPTZ)) AS ingestion_time,
    CASE
        WHEN record IS NULL THEN 'not one JSON object'
        WHEN (data_type, file_name, line_no) IN (SELECT (data_type, file_name, line_no) FROM misfits)
            THEN 'field of the wrong type'
        WHEN ingestion_time IS NULL THEN 'no valid ingestion_time'
        WHEN data_type = 'Crimes' AND (record ->> '$.id') IS NULL THEN 'no id'
    END AS reason
FROM landed_objects
WHERE trim(json_text, ' ') <> '' AND data_type IN (SELECT data_type FROM declared_fields)
