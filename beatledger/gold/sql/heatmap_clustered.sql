-- uses: silver_crimes
SELECT
    round(latitude::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS lat_round,
    round(longitude::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS lon_round,
    category,
    count(*) AS total_crimes
FROM silver_crimes
GROUP BY ALL
