-- uses: silver_searches
SELECT
    NULL::VARCHAR AS gender, object_of_search, outcome,
    count(*) AS total_searches,
    round(count(*) * 10000 / sum(count(*)) OVER (PARTITION BY object_of_search)) / 100 AS percent
FROM silver_searches
GROUP BY object_of_search, outcome
