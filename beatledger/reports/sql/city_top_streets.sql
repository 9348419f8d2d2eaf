-- uses: silver_crimes, folder_cities
SELECT
    city,
    year,
    row_number() OVER (city_year ORDER BY count(*) DESC, street_name)::INT AS position,
    street_name,
    count(*) AS crime_count,
    count(*) / sum(count(*)) OVER city_year AS share
FROM silver_crimes JOIN folder_cities USING (file_name)
WHERE year IS NOT NULL AND street_name <> 'Unnamed street'
GROUP BY city, year, street_name
WINDOW city_year AS (PARTITION BY city, year)
QUALIFY position <= 10
