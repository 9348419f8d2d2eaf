-- uses: gold_top_streets
WITH counts AS (
    SELECT *, year * 12 + month_num AS m
    FROM gold_top_streets
    WHERE year IS NOT NULL AND street_name <> 'Unnamed street'
), baselines AS (
    SELECT
        c.*,
        coalesce(sum(b.crime_count), 0) AS total,
        coalesce(sum(b.crime_count * b.crime_count), 0) AS squares
    FROM counts c
    LEFT JOIN counts b ON b.street_name = c.street_name AND c.m - b.m BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT
    street_name, year, month_num, crime_count,
    total / 12 AS baseline_mean,
    sqrt((12 * squares - total * total) / 144) AS baseline_sd
FROM baselines
WHERE m >= (SELECT min(m) + 12 FROM counts)
    AND crime_count >= 5
    AND 12 * crime_count - total > 3 * sqrt(12 * squares - total * total)
