SELECT
    if(trim(persistent_id, ' ') <> '', persistent_id, 'MISSING') AS persistent_id,
    id,
    coalesce(category, 'Unknown') AS category,
    coalesce(location_type, 'Unknown') AS location_type,
    if(trim(location_subtype, ' ') <> '', location_subtype, 'Unknown') AS location_subtype,
    if(isfinite(north), north, NULL) AS latitude,
    if(isfinite(east), east, NULL) AS longitude,
    coalesce(location.street.name, 'Unnamed street') AS street_name,
    coalesce(outcome_status.category, 'Not recorded') AS outcome_category,
    coalesce(outcome_status.date, 'Not available') AS outcome_date,
    try_cast(valid_month[1:4] AS INT) AS year,
    try_cast(valid_month[6:7] AS INT) AS month_num,
    ingestion_time,
    file_name
FROM (
    SELECT
        *,
        try_cast(regexp_extract(location.latitude, '^ *([-+.\deE]+) *$', 1) AS DOUBLE) AS north,
        try_cast(regexp_extract(location.longitude, '^ *([-+.\deE]+) *$', 1) AS DOUBLE) AS east,
        regexp_extract(month, '^\d{4}-(0[1-9]|1[0-2])$') AS valid_month
    FROM crimes
)
