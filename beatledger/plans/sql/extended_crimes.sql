-- uses: new_crimes
SELECT * FROM crimes UNION ALL BY NAME SELECT * FROM new_crimes
