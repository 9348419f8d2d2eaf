-- uses: extended_crimes, extended_searches
-- uses: crimes = extended_crimes, stop_searches = extended_searches
-- uses: gold_search_effectiveness
SELECT * FROM gold_search_effectiveness
