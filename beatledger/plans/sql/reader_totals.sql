-- uses: silver_crimes, silver_searches, gold_task_run
SELECT table_name, unnest(['name', 'csv']) AS via, row_count, total FROM gold_task_run
UNION ALL SELECT 'silver_crimes', 'name', count(*), count(*) FROM silver_crimes
UNION ALL SELECT 'silver_searches', 'name', count(*), count(*) FROM silver_searches
