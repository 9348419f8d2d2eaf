-- uses: bronze_rows, quarantined_lines
-- uses: extended_crimes, extended_searches, extended_forces, extended_categories
-- uses: crimes = extended_crimes, stop_searches = extended_searches
-- uses: police_forces = extended_forces, crime_categories = extended_categories
-- uses: silver_crimes, silver_searches, silver_forces, silver_categories
SELECT
    name AS data_type,
    (
        SELECT count(DISTINCT file_name)
        FROM landed_lines SEMI JOIN bronze_rows USING (data_type, file_name)
        WHERE data_type = name
    ) AS skipped_files,
    (SELECT count(*) FROM quarantined_lines WHERE data_type = name) AS bad_lines,
    bronze - (SELECT count(*) FROM bronze_rows WHERE data_type = name) AS appended_rows,
    bronze AS bronze_rows,
    silver AS silver_rows
FROM (
    SELECT 'Crimes', count(*), (SELECT count(*) FROM silver_crimes) FROM crimes
    UNION ALL SELECT 'Stop_and_Search', count(*), (SELECT count(*) FROM silver_searches) FROM stop_searches
    UNION ALL SELECT 'Police_Officers', count(*), (SELECT count(*) FROM silver_forces) FROM police_forces
    UNION ALL
    SELECT 'Crime_Categories', count(*), (SELECT count(*) FROM silver_categories) FROM crime_categories
) AS sizes (name, bronze, silver)
