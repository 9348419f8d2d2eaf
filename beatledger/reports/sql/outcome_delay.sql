-- uses: silver_crimes
WITH delays AS (
    SELECT category, outcome_category, date_diff(
        'month',
        make_date(year, month_num, 1),
        try_strptime(regexp_extract(outcome_date, '^\d{4}-\d\d$'), '%Y-%m')
    )::INT AS delay
    FROM silver_crimes
)
SELECT
    category,
    outcome_category,
    count(*) AS crimes,
    avg(delay) AS mean_months,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_months,
    list(delay ORDER BY delay)[(count(*) * 9 + 9) // 10] AS p90_months
FROM delays
WHERE delay >= 0
GROUP BY category, outcome_category
