WITH versions AS (
    SELECT persistent_id, ingestion_time, arg_max(coalesce(outcome_status.category, 'Not recorded'), id) AS seen
    FROM crimes
    WHERE trim(persistent_id, ' ') <> ''
    GROUP BY ALL
), changes AS (
    SELECT *
    FROM versions
    QUALIFY seen IS DISTINCT FROM lag(seen) OVER (PARTITION BY persistent_id ORDER BY ingestion_time)
)
SELECT
    persistent_id,
    row_number() OVER in_time::INT AS version,
    seen AS outcome_category,
    ingestion_time AS valid_from,
    lead(ingestion_time) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY persistent_id ORDER BY ingestion_time)
