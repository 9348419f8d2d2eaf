-- uses: gold_crime_heatmap, gold_crime_trend, gold_top_streets, gold_outcome_stats
SELECT table_name, year, month_num, count(*) AS row_count, sum(n)::BIGINT AS total
FROM (
    SELECT 'crime_heatmap' AS table_name, year, month_num, crime_density AS n FROM gold_crime_heatmap
    UNION ALL SELECT 'crime_trend', year, month_num, crime_count FROM gold_crime_trend
    UNION ALL SELECT 'top_streets', year, month_num, crime_count FROM gold_top_streets
    UNION ALL SELECT 'outcome_stats', NULL, NULL, outcome_count FROM gold_outcome_stats
)
GROUP BY ALL
