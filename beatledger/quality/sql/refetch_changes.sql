WITH fetches AS (
    SELECT year, month, city, file_name, min(timestamp_fetched) AS fetched
    FROM fetch_log
    WHERE data_type = 'Crimes' AND file_name IN (SELECT file_name FROM crimes)
    GROUP BY ALL
), pairs AS (
    SELECT
        year, month, city,
        lag(file_name) OVER (PARTITION BY year, month, city ORDER BY fetched, file_name) AS old_file,
        file_name AS new_file
    FROM fetches
    QUALIFY old_file IS NOT NULL
), versions AS (
    SELECT
        file_name,
        if(trim(persistent_id, ' ') <> '', 'persistent ' || persistent_id, 'id ' || id) AS crime,
        json_array(
            category, month, location.latitude, location.longitude, location.street.id, location.street.name,
            outcome_status.category, outcome_status.date
        ) AS content
    FROM crimes
    QUALIFY 1 = row_number() OVER (PARTITION BY file_name, crime ORDER BY ingestion_time DESC, id DESC)
), compared AS (
    SELECT
        year, month, city, old_file, new_file, crime,
        max(content) FILTER (file_name = old_file) AS earlier,
        max(content) FILTER (file_name = new_file) AS later
    FROM (SELECT *, unnest([old_file, new_file]) AS file_name FROM pairs)
    JOIN versions USING (file_name)
    GROUP BY ALL
)
SELECT
    year, month, city, old_file, new_file,
    count(*) FILTER (earlier IS NULL) AS added,
    count(*) FILTER (later IS NULL) AS withdrawn,
    count(*) FILTER (earlier <> later) AS changed,
    count(*) FILTER (earlier = later) AS unchanged
FROM compared
GROUP BY ALL
