-- uses: silver_searches
SELECT date, object_of_search, count(*) AS searches, sum(count(*)) OVER week::BIGINT AS searches_7d
FROM silver_searches
WHERE date IS NOT NULL
GROUP BY date, object_of_search
WINDOW week AS (PARTITION BY object_of_search ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING)
