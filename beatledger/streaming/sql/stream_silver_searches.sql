-- uses: silver_searches
SELECT
    datetime, gender, object_of_search, street_name, date, outcome, officer_ethnicity, self_ethnicity,
    ingestion_time
FROM silver_searches
