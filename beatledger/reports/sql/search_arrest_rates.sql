-- uses: silver_searches
WITH counts AS (
    SELECT object_of_search, officer_ethnicity, count(*) AS searches, countif(outcome = 'Arrest')::BIGINT AS arrests
    FROM silver_searches
    GROUP BY ALL
)
SELECT *, arrests / searches AS arrest_rate, arrests / searches / (
    SELECT nullif(sum(o.arrests), 0) / sum(o.searches)
    FROM counts o
    WHERE o.object_of_search = c.object_of_search AND o.officer_ethnicity <> c.officer_ethnicity
) AS rate_ratio
FROM counts c
