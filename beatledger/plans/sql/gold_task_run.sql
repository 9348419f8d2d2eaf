-- uses: gold_crime_run, gold_search_outcomes, gold_search_effectiveness
SELECT
    'gold_' || table_name AS table_name,
    task,
    coalesce(sum(row_count), 0)::BIGINT AS row_count,
    coalesce(sum(total), 0)::BIGINT AS total
FROM (VALUES
    ('search_outcomes', 'search_outcome'),
    ('crime_heatmap', 'crime_heatmap'),
    ('crime_trend', 'crime_heatmap'),
    ('top_streets', 'crime_heatmap'),
    ('outcome_stats', 'crime_heatmap'),
    ('search_effectiveness', 'search_effectiveness')
) AS tasks (table_name, task)
LEFT JOIN (
    SELECT table_name, row_count, total FROM gold_crime_run
    UNION ALL SELECT 'search_outcomes', 1, total_searches FROM gold_search_outcomes
    UNION ALL SELECT 'search_effectiveness', 1, match_count FROM gold_search_effectiveness
) USING (table_name)
GROUP BY ALL
