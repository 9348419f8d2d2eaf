-- uses: cleaned_crimes
SELECT *, count(DISTINCT id) OVER (PARTITION BY persistent_id) AS merged_ids
FROM cleaned_crimes
QUALIFY 1 = row_number() OVER (PARTITION BY persistent_id ORDER BY ingestion_time DESC, id DESC)
