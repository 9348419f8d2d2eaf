-- uses: bronze_rows
SELECT
    data_type,
    file_name,
    coalesce(logged, 0) AS log_rows,
    coalesce(landed, 0) AS landed_rows,
    coalesce(loaded, 0) AS bronze_rows,
    coalesce(loaded - different, 0) AS repeated_rows,
    CASE
        WHEN logged IS NULL THEN 'unlogged'
        WHEN landed IS NULL AND loaded IS NULL THEN 'lost'
        WHEN loaded IS NULL THEN 'waiting'
        WHEN loaded > different THEN 'repeated'
        ELSE 'loaded'
    END AS status
FROM (SELECT data_type, file_name, count(*) AS logged FROM fetch_log GROUP BY ALL)
FULL JOIN (
    SELECT data_type, file_name, count(*) AS landed FROM landed_lines GROUP BY ALL
) USING (data_type, file_name)
FULL JOIN (
    SELECT data_type, file_name, count(*) AS loaded, count(DISTINCT content) AS different
    FROM bronze_rows
    GROUP BY ALL
) USING (data_type, file_name)
