WITH per_name AS (
    SELECT *
    FROM crime_categories
    QUALIFY 1 = row_number() OVER (PARTITION BY name ORDER BY ingestion_time DESC, url NULLS LAST)
), filled AS (
    SELECT coalesce(url, 'N/A') AS url, coalesce(name, 'Unknown Category') AS name, ingestion_time
    FROM per_name
)
SELECT url, first(name ORDER BY ingestion_time DESC, name) AS name FROM filled GROUP BY url
