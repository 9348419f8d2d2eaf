-- uses: crime_cells
WITH RECURSIVE dense AS (
    SELECT * FROM crime_cells WHERE crimes >= 10
), reach AS (
    SELECT *, lat_cell AS lat, lon_cell AS lon, crimes AS n FROM dense
    UNION
    SELECT r.lat_cell, r.lon_cell, r.crimes, d.*
    FROM reach r
    JOIN dense d ON d.lat_cell BETWEEN lat - 1 AND lat + 1 AND d.lon_cell BETWEEN lon - 1 AND lon + 1
)
SELECT
    lat_cell, lon_cell, crimes,
    min(lat) AS region_lat_cell,
    first(lon ORDER BY lat, lon) AS region_lon_cell,
    count(*) AS region_cells,
    sum(n)::BIGINT AS region_crimes
FROM reach
GROUP BY ALL
