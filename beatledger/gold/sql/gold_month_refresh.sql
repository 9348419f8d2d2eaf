-- uses: cleaned_crimes, gold_crime_trend
WITH keyed AS (
    SELECT *, if(persistent_id = 'MISSING', id, 0) AS fallback, ingestion_time >= '2025-01-01' AS arriving
    FROM cleaned_crimes
), previous AS (
    SELECT *
    FROM keyed
    WHERE NOT arriving
    QUALIFY 1 = row_number() OVER (PARTITION BY persistent_id, fallback ORDER BY ingestion_time DESC, id DESC)
), touched AS (
    SELECT year, month_num FROM keyed WHERE arriving
    UNION
    SELECT year, month_num FROM previous SEMI JOIN (FROM keyed WHERE arriving) USING (persistent_id, fallback)
)
SELECT *, EXISTS (
    SELECT 1 FROM touched t WHERE (t.year, t.month_num) IS NOT DISTINCT FROM (g.year, g.month_num)
) AS refreshed
FROM gold_crime_trend g
