-- uses: decoded_responses
SELECT
    response_id,
    position::INT AS position,
    if(json_type(e, '$.id') LIKE '%BIGINT', try_cast(e ->> '$.id' AS BIGINT), NULL) AS id,
    e ->> '$.persistent_id' AS persistent_id,
    e ->> '$.category' AS category,
    e ->> '$.month' AS month,
    e ->> '$.location.latitude' AS latitude,
    e ->> '$.location.longitude' AS longitude,
    CASE
        WHEN json_type(e, '$.location.street.id') LIKE '%BIGINT'
        THEN try_cast(e ->> '$.location.street.id' AS BIGINT)
    END AS street_id,
    e ->> '$.location.street.name' AS street_name,
    e ->> '$.outcome_status.category' AS outcome_category,
    e ->> '$.outcome_status.date' AS outcome_date
FROM (
    SELECT response_id, unnest(elements) AS e, generate_subscripts(elements, 1) AS position
    FROM decoded_responses
    WHERE data_type = 'Crimes' AND status_code = 200
)
