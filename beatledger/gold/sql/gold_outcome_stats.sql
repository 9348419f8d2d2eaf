-- uses: silver_crimes
SELECT category, outcome_category, count(*) AS outcome_count FROM silver_crimes GROUP BY ALL
