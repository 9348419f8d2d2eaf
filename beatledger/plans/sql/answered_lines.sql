-- uses: decoded_responses, ingest_responses
-- The lines that the accepted answers for crimes land as.
SELECT
    file_name,
    data_type,
    row_number() OVER (ORDER BY response_id, element) AS line_no,
    json_merge_patch(element, json_object('ingestion_time', received_at || 'Z'))::VARCHAR AS json_text
FROM (
    SELECT response_id, file_name, data_type, received_at, unnest(elements) AS element
    FROM decoded_responses JOIN ingest_responses USING (response_id)
    WHERE data_type = 'Crimes' AND verdict = 'landed'
)
