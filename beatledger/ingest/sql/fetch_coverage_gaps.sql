WITH wanted AS (
    SELECT city, data_type, unnest(range(36)) AS n
    FROM (SELECT city, unnest(['Crimes', 'Stop_and_Search']) AS data_type FROM cities)
), uncovered AS (
    SELECT *, n - row_number() OVER (PARTITION BY city, data_type ORDER BY n) AS run
    FROM (SELECT *, (2022 + n // 12)::VARCHAR AS year, printf('%02d', n % 12 + 1) AS month FROM wanted)
    ANTI JOIN fetch_log USING (city, data_type, year, month)
)
SELECT
    city,
    data_type,
    min(year || '-' || month) AS first_month,
    max(year || '-' || month) AS last_month,
    count(*)::INT AS months
FROM uncovered
GROUP BY city, data_type, run
