-- uses: silver_crimes
SELECT street_name, count(*) AS crime_count, rank() OVER (ORDER BY count(*) DESC) AS street_rank
FROM silver_crimes
GROUP BY street_name
