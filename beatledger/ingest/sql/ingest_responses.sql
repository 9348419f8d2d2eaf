-- uses: decoded_responses
WITH checked AS (
    SELECT
        *,
        CASE
            WHEN city NOT IN (SELECT city FROM cities) THEN 'unknown_city'
            WHEN (year, month, city, data_type) IN (SELECT (year, month, city, data_type) FROM fetch_log)
                THEN 'already_fetched'
            WHEN data_type NOT IN ('Crimes', 'Stop_and_Search', 'Police_Officers', 'Crime_Categories')
                THEN 'unsupported'
            WHEN status_code <> 200 THEN 'failed'
            WHEN elements IS NULL THEN 'undecodable'
            WHEN len(elements) = 0 THEN 'empty'
        END AS refusal
    FROM decoded_responses
), numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY year, month, city, data_type, refusal ORDER BY received_at, response_id) AS n
    FROM checked
)
SELECT
    response_id,
    coalesce(refusal, if(n = 1, 'landed', 'repeat')) AS verdict,
    if(verdict = 'landed', len(elements), 0) AS records,
    if(verdict = 'landed', data_type || strftime(received_at, '_%Y-%m-%d_%I-%M-%S%p'), NULL) AS file_name
FROM numbered
