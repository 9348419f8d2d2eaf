-- uses: new_lines = checked_lines
-- uses: new_crimes, new_searches, new_forces, bronze_categories
SELECT data_type, file_name, count(*) FILTER (loaded) AS loaded_rows, count(*) FILTER (NOT loaded) AS bad_lines
FROM (
    SELECT data_type, file_name, false AS loaded FROM new_lines WHERE reason IS NOT NULL
    UNION ALL SELECT 'Crimes', file_name, true FROM new_crimes
    UNION ALL SELECT 'Stop_and_Search', file_name, true FROM new_searches
    UNION ALL SELECT 'Police_Officers', file_name, true FROM new_forces
    UNION ALL SELECT 'Crime_Categories', file_name, true FROM bronze_categories
)
GROUP BY ALL
