-- uses: located_crimes
WITH running AS (
    SELECT
        year,
        row_number() OVER busiest AS taken,
        sum(count(*)) OVER busiest AS held,
        count(*) OVER (PARTITION BY year) AS points,
        sum(count(*)) OVER (PARTITION BY year)::BIGINT AS crimes
    FROM located_crimes
    WHERE year IS NOT NULL
    GROUP BY year, latitude, longitude
    WINDOW busiest AS (PARTITION BY year ORDER BY count(*) DESC, latitude, longitude)
)
SELECT year, percent, min(taken) AS points_needed, points, crimes
FROM (SELECT *, unnest([25, 50, 80]) AS percent FROM running)
WHERE held * 100 >= crimes * percent
GROUP BY ALL
