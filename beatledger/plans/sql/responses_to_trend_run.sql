-- uses: trend_before = gold_crime_trend
-- uses: landed_lines = answered_lines, crimes = extended_crimes
-- uses: trend_after = gold_crime_trend
SELECT year, month_num, category, sum(earlier)::BIGINT AS count_before, sum(later)::BIGINT AS crime_count
FROM (
    SELECT year, month_num, category, crime_count AS earlier, 0 AS later FROM trend_before
    UNION ALL
    SELECT year, month_num, category, 0, crime_count FROM trend_after
)
GROUP BY ALL
