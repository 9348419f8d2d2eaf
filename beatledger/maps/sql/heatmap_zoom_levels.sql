-- uses: located_crimes
WITH counts AS (
    SELECT
        decimals,
        round(latitude::VARCHAR::DECIMAL(28, 22) * (10 ** decimals)::INT)::INT AS lat_cell,
        round(longitude::VARCHAR::DECIMAL(28, 22) * (10 ** decimals)::INT)::INT AS lon_cell,
        category,
        count(*) AS n
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS decimals FROM located_crimes)
    GROUP BY ALL
)
SELECT
    decimals, lat_cell, lon_cell,
    sum(n)::BIGINT AS total_crimes,
    first(category ORDER BY n DESC, category) AS top_category,
    max(n) AS top_count
FROM counts
GROUP BY ALL
