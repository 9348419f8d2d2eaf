-- uses: silver_crimes
SELECT *
FROM silver_crimes
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
