-- uses: new_lines
SELECT DISTINCT parsed.*, ingestion_time, file_name
FROM (
    SELECT *, from_json(record, '{
        "id": "BIGINT", "persistent_id": "TEXT", "category": "TEXT", "context": "TEXT",
        "location": {"latitude": "TEXT", "longitude": "TEXT", "street": {"id": "BIGINT", "name": "TEXT"}},
        "location_subtype": "TEXT", "location_type": "TEXT", "month": "TEXT",
        "outcome_status": {"category": "TEXT", "date": "TEXT"}
    }') AS parsed
    FROM new_lines
    WHERE data_type = 'Crimes' AND reason IS NULL
)
