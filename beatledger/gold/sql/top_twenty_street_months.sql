-- uses: gold_top_streets
SELECT row_number() OVER busiest::INT AS position, *
FROM gold_top_streets
WINDOW busiest AS (ORDER BY crime_count DESC, year DESC NULLS LAST, month_num DESC NULLS LAST, street_name)
QUALIFY position <= 20
