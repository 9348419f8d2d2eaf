WITH first_seen AS (
    SELECT try_strptime(regexp_extract(month, '^\d{4}-\d\d$'), '%Y-%m') AS happened, ingestion_time
    FROM crimes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY if(trim(persistent_id, ' ') <> '', 'persistent ' || persistent_id, 'id ' || id)
        ORDER BY ingestion_time, id
    )
), counted AS (
    SELECT
        year(happened)::INT AS year,
        month(happened)::INT AS month_num,
        date_diff('month', happened, ingestion_time)::INT AS lag_months,
        count(*) AS crimes
    FROM first_seen
    WHERE happened IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(crimes) OVER (period ORDER BY lag_months) / sum(crimes) OVER period AS cumulative_share
FROM counted
WINDOW period AS (PARTITION BY year, month_num)
