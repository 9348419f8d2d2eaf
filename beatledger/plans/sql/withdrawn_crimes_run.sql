-- uses: cleaned_crimes, silver_crimes
WITH requests AS (
    SELECT file_name, any_value((year, month, city)) AS request
    FROM fetch_log
    WHERE data_type = 'Crimes'
    GROUP BY file_name
    HAVING count(DISTINCT (year, month, city)) = 1
), superseded AS (
    SELECT file_name
    FROM (SELECT file_name, max(ingestion_time) AS fetched FROM crimes GROUP BY file_name)
    JOIN requests USING (file_name)
    QUALIFY fetched < max(fetched) OVER (PARTITION BY request)
), keys AS (
    SELECT
        persistent_id,
        if(persistent_id = 'MISSING', id, 0) AS fallback_id,
        bool_and(file_name IN (SELECT file_name FROM superseded)) AS gone
    FROM cleaned_crimes
    GROUP BY ALL
)
SELECT year, month_num, category, count(*) FILTER (gone) AS withdrawn, count(*) FILTER (NOT gone) AS crime_count
FROM (SELECT *, if(persistent_id = 'MISSING', id, 0) AS fallback_id FROM silver_crimes)
JOIN keys USING (persistent_id, fallback_id)
GROUP BY ALL
