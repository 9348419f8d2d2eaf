-- uses: bronze_categories
SELECT * FROM crime_categories UNION ALL BY NAME SELECT * FROM bronze_categories
