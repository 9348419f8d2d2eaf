-- uses: new_lines
SELECT DISTINCT parsed.*, ingestion_time, file_name
FROM (
    SELECT *, from_json(record, '{
        "datetime": "TEXT", "age_range": "TEXT", "gender": "TEXT", "involved_person": "BOOLEAN",
        "legislation": "TEXT", "object_of_search": "TEXT", "operation": "TEXT", "operation_name": "TEXT",
        "outcome": "TEXT", "outcome_linked_to_object_of_search": "BOOLEAN",
        "outcome_object": {"id": "TEXT", "name": "TEXT"}, "removal_of_more_than_outer_clothing": "BOOLEAN",
        "location": {"latitude": "TEXT", "longitude": "TEXT", "street": {"id": "BIGINT", "name": "TEXT"}},
        "officer_defined_ethnicity": "TEXT", "self_defined_ethnicity": "TEXT", "type": "TEXT"
    }') AS parsed
    FROM new_lines
    WHERE data_type = 'Stop_and_Search' AND reason IS NULL
)
