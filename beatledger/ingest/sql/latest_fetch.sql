SELECT
    year, month, city, data_type,
    first(file_name ORDER BY timestamp_fetched DESC, file_name DESC) AS file_name,
    max(timestamp_fetched) AS timestamp_fetched,
    count(DISTINCT file_name) AS fetches
FROM fetch_log
GROUP BY ALL
