-- uses: cleaned_crimes
SELECT
    persistent_id, id, category, street_name, outcome_category, year, month_num, ingestion_time,
    CASE
        WHEN min(ingestion_time) OVER crime >= '2024-07-01' THEN 'inserted'
        WHEN max(ingestion_time) OVER crime < '2024-07-01' THEN 'kept'
        ELSE 'updated'
    END AS change
FROM cleaned_crimes
WINDOW crime AS (PARTITION BY persistent_id, if(persistent_id = 'MISSING', id, NULL))
QUALIFY 1 = row_number() OVER (crime ORDER BY ingestion_time DESC, id DESC)
