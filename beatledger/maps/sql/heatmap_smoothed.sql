-- uses: crime_cells
SELECT
    lat_cell + north AS lat_cell,
    lon_cell + east AS lon_cell,
    sum(if(north = 0 AND east = 0, crimes, 0))::BIGINT AS crimes,
    sum(crimes * (2 - abs(north)) * (2 - abs(east))) / 16 AS density
FROM (SELECT *, unnest([-1, 0, 1]) AS east FROM (SELECT *, unnest([-1, 0, 1]) AS north FROM crime_cells))
GROUP BY 1, 2
