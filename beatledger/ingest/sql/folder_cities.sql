SELECT file_name, min(city) AS city
FROM fetch_log
GROUP BY file_name
