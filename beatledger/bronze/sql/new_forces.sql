-- uses: new_lines
SELECT DISTINCT parsed.*, ingestion_time, file_name
FROM (
    SELECT *, from_json(record, '{
        "id": "TEXT", "name": "TEXT", "description": "TEXT", "url": "TEXT", "telephone": "TEXT",
        "engagement_methods": [{"url": "TEXT", "description": "TEXT", "title": "TEXT"}]
    }') AS parsed
    FROM new_lines
    WHERE data_type = 'Police_Officers' AND reason IS NULL
)
