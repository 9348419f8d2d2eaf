-- uses: gold_search_effectiveness
WITH cells AS (
    SELECT object_of_search, category, coalesce(sum(match_count), 0)::BIGINT AS match_count
    FROM (
        SELECT
            object_of_search,
            unnest((SELECT list(DISTINCT category) FROM gold_search_effectiveness)) AS category
        FROM (SELECT DISTINCT object_of_search FROM gold_search_effectiveness)
    )
    LEFT JOIN gold_search_effectiveness USING (object_of_search, category)
    GROUP BY ALL
)
SELECT
    *,
    match_count / sum(match_count) OVER (PARTITION BY object_of_search) AS share,
    share / (sum(match_count) OVER (PARTITION BY category) / sum(match_count) OVER ()) AS lift
FROM cells
