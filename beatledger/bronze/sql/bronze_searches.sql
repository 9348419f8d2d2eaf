-- uses: new_searches
SELECT
    datetime, age_range, gender, involved_person, legislation, object_of_search, operation, operation_name,
    outcome, outcome_linked_to_object_of_search,
    outcome_object.id AS outcome_id, outcome_object.name AS outcome_name, removal_of_more_than_outer_clothing,
    location.latitude, location.longitude, location.street.id AS street_id, location.street.name AS street_name,
    officer_defined_ethnicity, self_defined_ethnicity, type, ingestion_time, file_name
FROM new_searches
