-- uses: cleaned_crimes
SELECT *
FROM cleaned_crimes
QUALIFY 1 = row_number() OVER (
    PARTITION BY persistent_id, if(persistent_id = 'MISSING', id, NULL) ORDER BY ingestion_time DESC, id DESC
)
