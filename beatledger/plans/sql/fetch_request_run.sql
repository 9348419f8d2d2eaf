-- uses: resolve_fetch_requests, latest_fetch, ingest_responses
WITH answers AS (
    SELECT year, month, city, data_type, list(verdict) AS verdicts, max(file_name) AS folder, max(records) AS records
    FROM api_responses JOIN ingest_responses USING (response_id)
    GROUP BY ALL
), judged AS (
    SELECT
        request_id,
        CASE
            WHEN resolve_fetch_requests.status <> 'ok' THEN 'invalid'
            WHEN latest_fetch.file_name IS NOT NULL THEN 'reused'
            WHEN list_contains(verdicts, 'landed') THEN 'fetched'
            WHEN list_contains(verdicts, 'empty') THEN 'empty'
            WHEN verdicts IS NOT NULL THEN 'failed'
            ELSE 'unanswered'
        END AS outcome,
        latest_fetch.file_name,
        folder,
        records
    FROM fetch_requests
    JOIN resolve_fetch_requests USING (request_id)
    LEFT JOIN latest_fetch USING (year, month, city, data_type)
    LEFT JOIN answers USING (year, month, city, data_type)
)
SELECT
    request_id,
    outcome AS status,
    CASE outcome WHEN 'reused' THEN file_name WHEN 'fetched' THEN folder END AS file_name,
    if(outcome = 'fetched', records, 0) AS records
FROM judged
