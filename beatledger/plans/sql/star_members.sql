-- uses: silver_crimes, silver_searches
SELECT dimension, member, count(*) FILTER (is_crime) AS crimes, count(*) FILTER (NOT is_crime) AS searches
FROM (
    SELECT
        unnest(['street', 'month', 'category']) AS dimension,
        unnest([street_name, coalesce(printf('%04d-%02d', year, month_num), 'Unknown'), category]) AS member,
        true AS is_crime
    FROM silver_crimes
    UNION ALL
    SELECT
        unnest(['street', 'month', 'object']),
        unnest([street_name, coalesce(strftime(date, '%Y-%m'), 'Unknown'), object_of_search]),
        false
    FROM silver_searches
)
GROUP BY ALL
