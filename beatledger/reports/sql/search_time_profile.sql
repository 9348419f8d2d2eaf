-- uses: silver_searches
SELECT
    object_of_search,
    isodow(date)::INT AS weekday,
    if(date IS NULL, NULL, try_cast(regexp_extract(datetime[11:], '^T([01]\d|2[0-3])', 1) AS INT)) AS hour,
    count(*) AS searches,
    count(*) FILTER (outcome = 'Arrest') AS arrests
FROM silver_searches
GROUP BY ALL
