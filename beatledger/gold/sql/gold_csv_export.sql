-- uses: gold_top_streets
SELECT * FROM gold_top_streets
