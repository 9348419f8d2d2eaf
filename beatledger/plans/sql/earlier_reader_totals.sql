-- uses: earlier_crimes, earlier_searches
-- uses: crimes = earlier_crimes, stop_searches = earlier_searches
-- uses: reader_totals
SELECT * FROM reader_totals
