-- uses: silver_crimes
SELECT latitude, longitude, category, count(*) AS crime_density FROM silver_crimes GROUP BY ALL
