-- uses: gold_crime_trend
SELECT * FROM gold_crime_trend
