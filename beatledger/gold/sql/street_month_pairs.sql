-- uses: silver_crimes, silver_searches
WITH s AS (
    SELECT street_name, year(date)::INT AS year, month(date)::INT AS month_num, count(*) AS n
    FROM silver_searches
    WHERE date IS NOT NULL
    GROUP BY ALL
), c AS (
    SELECT street_name, year, month_num, count(*) AS m FROM silver_crimes WHERE year IS NOT NULL GROUP BY ALL
)
SELECT
    street_name, year, month_num,
    coalesce(n, 0) AS searches, coalesce(m, 0) AS crimes, coalesce(n * m, 0) AS pairs
FROM s FULL JOIN c USING (street_name, year, month_num)
