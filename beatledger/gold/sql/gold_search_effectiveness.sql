-- uses: effectiveness_by_period
SELECT object_of_search, category, outcome, outcome_category, sum(match_count)::BIGINT AS match_count
FROM effectiveness_by_period
GROUP BY ALL
