-- uses: new_crimes
SELECT
    id, persistent_id, category, context,
    location.latitude, location.longitude, location.street.id AS street_id, location.street.name AS street_name,
    location_subtype, location_type, month,
    outcome_status.category AS outcome_category, outcome_status.date AS outcome_date,
    ingestion_time, file_name
FROM new_crimes
