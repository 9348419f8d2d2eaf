-- uses: silver_crimes
SELECT year, month_num, latitude, longitude, category, count(*) AS crime_density
FROM silver_crimes
GROUP BY ALL
