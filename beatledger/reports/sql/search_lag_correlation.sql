-- uses: street_month_pairs
WITH activity AS (
    SELECT *, year * 12 + month_num AS m FROM street_month_pairs WHERE street_name <> 'Unnamed street'
), span AS (
    SELECT generate_series(min(m), max(m)) AS months FROM activity WHERE crimes > 0
), grid AS (
    SELECT street_name, m, coalesce(searches, 0) AS searches, coalesce(crimes, 0) AS crimes
    FROM (
        SELECT street_name, unnest((SELECT months FROM span)) AS m
        FROM (SELECT DISTINCT street_name FROM activity WHERE m IN (SELECT unnest(months) FROM span))
    )
    LEFT JOIN activity USING (street_name, m)
), observed AS (
    SELECT shift, a.searches, b.crimes
    FROM (SELECT *, unnest(generate_series(-3, 3)) AS shift FROM grid) a
    JOIN grid b ON a.street_name = b.street_name AND b.m = a.m + shift
)
SELECT shift::INT AS lag_months, count(crimes) AS observations, nullif(corr(searches, crimes), 'NaN') AS correlation
FROM generate_series(-3, 3) AS lags (shift) LEFT JOIN observed USING (shift)
GROUP BY shift
