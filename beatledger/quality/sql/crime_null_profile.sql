-- uses: silver_crimes
SELECT
    count(*) AS row_count,
    count(*) - count(nullif(trim(COLUMNS('(.*)')::VARCHAR, ' '), '')) AS "\1_null_or_blank"
FROM silver_crimes
