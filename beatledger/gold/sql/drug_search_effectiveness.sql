-- uses: gold_search_effectiveness
SELECT * FROM gold_search_effectiveness WHERE object_of_search = 'Controlled drugs'
