-- uses: gold_outcome_stats, silver_categories
SELECT
    category,
    outcome_category,
    coalesce(name, 'Unknown Category') AS category_name,
    outcome_count,
    outcome_count / sum(outcome_count) OVER (PARTITION BY category) AS share
FROM gold_outcome_stats LEFT JOIN silver_categories ON url = category
