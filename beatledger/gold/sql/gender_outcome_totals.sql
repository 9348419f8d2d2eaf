-- uses: gold_search_outcomes
SELECT gender, outcome_friendly, sum(total_searches)::BIGINT AS total FROM gold_search_outcomes GROUP BY ALL
