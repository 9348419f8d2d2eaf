-- uses: new_forces
SELECT
    id, name, description, url, telephone, len(engagement_methods)::INT AS method_count,
    ingestion_time, file_name
FROM new_forces
