-- uses: gold_search_effectiveness
SELECT * FROM gold_search_effectiveness
