-- uses: new_searches
SELECT * FROM stop_searches UNION ALL BY NAME SELECT * FROM new_searches
