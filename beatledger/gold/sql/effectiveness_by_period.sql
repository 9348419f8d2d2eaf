-- uses: silver_crimes, silver_searches
SELECT c.year, c.month_num, object_of_search, category, outcome, outcome_category, count(*) AS match_count
FROM silver_searches s
JOIN silver_crimes c ON s.street_name = c.street_name AND year(date) = c.year AND month(date) = c.month_num
GROUP BY ALL
