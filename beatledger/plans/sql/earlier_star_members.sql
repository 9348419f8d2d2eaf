-- uses: earlier_crimes, earlier_searches
-- uses: crimes = earlier_crimes, stop_searches = earlier_searches
-- uses: star_members
SELECT * FROM star_members
