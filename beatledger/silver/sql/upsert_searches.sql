-- uses: cleaned_searches
SELECT
    datetime, gender, object_of_search, street_name,
    first(outcome ORDER BY ingestion_time DESC, outcome) AS outcome,
    max(ingestion_time) AS ingestion_time,
    CASE
        WHEN min(ingestion_time) >= '2024-07-01' THEN 'inserted'
        WHEN max(ingestion_time) < '2024-07-01' THEN 'kept'
        ELSE 'updated'
    END AS change
FROM cleaned_searches
GROUP BY ALL
