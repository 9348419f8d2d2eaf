-- uses: located_crimes, silver_searches
WITH distances AS (
    SELECT s.datetime, s.gender, s.object_of_search, s.street_name, 2 * 6371000 * asin(sqrt(
        sin(radians(c.latitude - s.latitude) / 2) ** 2
        + cos(radians(s.latitude)) * cos(radians(c.latitude)) * sin(radians(c.longitude - s.longitude) / 2) ** 2
    )) AS metres
    FROM silver_searches s
    LEFT JOIN located_crimes c ON c.year = year(s.date) AND c.month_num = month(s.date)
    WHERE s.date IS NOT NULL
        AND abs(s.latitude) <= 90 AND abs(s.longitude) <= 180 AND NOT (s.latitude = 0 AND s.longitude = 0)
)
SELECT
    datetime, gender, object_of_search, street_name,
    count(*) FILTER (metres <= 200) AS nearby_crimes,
    min(metres) FILTER (metres <= 200) AS nearest_m
FROM distances
GROUP BY ALL
