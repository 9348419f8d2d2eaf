-- The rows of all four bronze tables, each as one JSON text.
SELECT 'Crimes' AS data_type, file_name, to_json(stored) AS content FROM crimes stored
UNION ALL SELECT 'Stop_and_Search', file_name, to_json(stored) FROM stop_searches stored
UNION ALL SELECT 'Police_Officers', file_name, to_json(stored) FROM police_forces stored
UNION ALL SELECT 'Crime_Categories', file_name, to_json(stored) FROM crime_categories stored
