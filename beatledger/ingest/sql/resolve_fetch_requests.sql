SELECT
    request_id,
    CASE
        WHEN c.city IS NULL THEN 'unknown_city'
        WHEN (
            regexp_full_match(year, '\d{4}') AND try_cast(year AS INT) >= 2022
            AND regexp_full_match(month, '0[1-9]|1[0-2]')
        ) IS NOT TRUE THEN 'bad_period'
        WHEN data_type IN ('Crimes', 'Stop_and_Search', 'Police_Officers', 'Crime_Categories') THEN 'ok'
        ELSE 'unsupported'
    END AS status,
    latitude,
    longitude,
    force_id,
    CASE
        WHEN status <> 'ok' THEN NULL
        WHEN data_type = 'Crimes'
            THEN printf('crimes-street/all-crime?lat=%s&lng=%s&date=%s-%s', latitude, longitude, year, month)
        WHEN data_type = 'Stop_and_Search'
            THEN printf('stops-street?lat=%s&lng=%s&date=%s-%s', latitude, longitude, year, month)
        WHEN data_type = 'Police_Officers' THEN printf('forces/%s/people', force_id)
        ELSE printf('crime-categories?date=%s-%s', year, month)
    END AS resource
FROM fetch_requests r
LEFT JOIN cities c ON r.city = c.city
