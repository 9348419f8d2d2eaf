-- uses: located_crimes
WITH centres AS (
    SELECT city, force_id, try_cast(latitude AS DOUBLE) AS north, try_cast(longitude AS DOUBLE) AS east
    FROM cities
    WHERE abs(north) <= 90 AND abs(east) <= 180 AND NOT (north = 0 AND east = 0)
), points AS (
    SELECT latitude, longitude, count(*) AS crimes FROM located_crimes GROUP BY ALL
)
SELECT latitude, longitude, crimes, nearest.city, nearest.force_id, nearest.distance_m
FROM (
    SELECT *, (
        SELECT min({
            distance_m: 2 * 6371000 * asin(sqrt(
                sin(radians(north - latitude) / 2) ** 2
                + cos(radians(latitude)) * cos(radians(north)) * sin(radians(east - longitude) / 2) ** 2
            )),
            city: city,
            force_id: force_id
        })
        FROM centres
    ) AS nearest
    FROM points
)
