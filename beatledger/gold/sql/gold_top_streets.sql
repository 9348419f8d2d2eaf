-- uses: silver_crimes
SELECT year, month_num, street_name, count(*) AS crime_count FROM silver_crimes GROUP BY ALL
