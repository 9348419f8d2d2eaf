-- uses: new_forces
SELECT * FROM police_forces UNION ALL BY NAME SELECT * FROM new_forces
