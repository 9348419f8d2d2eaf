-- uses: resolve_fetch_requests
SELECT year, month, city, data_type, count(*) AS requests, min(requested_at) AS first_requested_at
FROM fetch_requests
JOIN resolve_fetch_requests USING (request_id)
ANTI JOIN fetch_log USING (year, month, city, data_type)
WHERE status = 'ok'
GROUP BY ALL
