-- uses: silver_crimes
SELECT
    persistent_id, id, category, latitude, longitude, street_name, outcome_category, year, month_num,
    ingestion_time
FROM silver_crimes
