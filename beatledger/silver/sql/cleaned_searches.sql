SELECT
    datetime,
    coalesce(upper(gender), 'Not specified') AS gender,
    coalesce(object_of_search, 'Not specified') AS object_of_search,
    coalesce(location.street.name, 'Unnamed street') AS street_name,
    coalesce(outcome, 'Not recorded') AS outcome,
    coalesce(upper(officer_defined_ethnicity), 'Not specified') AS officer_ethnicity,
    coalesce(upper(self_defined_ethnicity), 'Not specified') AS self_ethnicity,
    coalesce(age_range, 'Unknown') AS age_range,
    try_cast(regexp_extract(datetime, '^\d{4}-\d\d-\d\d') AS DATE) AS date,
    file_name,
    ingestion_time,
    involved_person,
    if(isfinite(north), north, NULL) AS latitude,
    coalesce(legislation, 'Unknown') AS legislation,
    if(isfinite(east), east, NULL) AS longitude,
    operation_name,
    outcome_object.id AS outcome_id,
    coalesce(outcome_linked_to_object_of_search, false) AS outcome_linked_to_object_of_search,
    coalesce(outcome_object.name, 'Not recorded') AS outcome_name,
    if(removal_of_more_than_outer_clothing, 1, 0) AS outer_clothing_removed,
    removal_of_more_than_outer_clothing,
    coalesce(type, 'Unknown') AS search_type
FROM (
    SELECT
        *,
        try_cast(regexp_extract(location.latitude, '^ *([-+.\deE]+) *$', 1) AS DOUBLE) AS north,
        try_cast(regexp_extract(location.longitude, '^ *([-+.\deE]+) *$', 1) AS DOUBLE) AS east
    FROM stop_searches
)
