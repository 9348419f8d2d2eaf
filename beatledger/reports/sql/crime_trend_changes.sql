-- uses: silver_crimes
WITH counts AS (
    SELECT category, year * 12 + month_num - 1 AS m, count(*) AS n
    FROM silver_crimes
    WHERE year IS NOT NULL
    GROUP BY ALL
), series AS (
    SELECT category, m, coalesce(n, 0) AS n
    FROM (
        SELECT category, unnest((SELECT generate_series(min(m), max(m)) FROM counts)) AS m
        FROM (SELECT DISTINCT category FROM counts)
    )
    LEFT JOIN counts USING (category, m)
)
SELECT
    category,
    (m // 12)::INT AS year,
    (m % 12 + 1)::INT AS month_num,
    n AS crime_count,
    n - lag(n) OVER in_time AS month_change,
    n - lag(n, 12) OVER in_time AS year_change,
    if(lag(n, 11) OVER in_time IS NULL, NULL, sum(n) OVER (in_time ROWS 11 PRECEDING))::BIGINT AS total_12m
FROM series
WINDOW in_time AS (PARTITION BY category ORDER BY m)
