-- uses: silver_crimes, silver_searches, folder_cities
WITH events AS (
    SELECT file_name, year, true AS is_crime, NULL AS outcome FROM silver_crimes
    UNION ALL
    SELECT file_name, year(date)::INT, false, outcome FROM silver_searches
), names AS (
    SELECT id AS force_id, first(name ORDER BY ingestion_time DESC, name) AS name
    FROM police_forces
    WHERE name IS NOT NULL
    GROUP BY id
)
SELECT
    force_id,
    year,
    coalesce(name, 'Unknown') AS force_name,
    count(*) FILTER (is_crime) AS crimes,
    count(*) FILTER (NOT is_crime) AS searches,
    count(*) FILTER (outcome = 'Arrest') AS arrests,
    searches / nullif(crimes, 0) AS searches_per_crime
FROM events
JOIN folder_cities USING (file_name)
JOIN cities USING (city)
LEFT JOIN names USING (force_id)
WHERE year IS NOT NULL
GROUP BY force_id, year, name
