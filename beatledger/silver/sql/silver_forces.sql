-- uses: force_channels
SELECT *
FROM force_channels
QUALIFY 1 = row_number() OVER (
    PARTITION BY id
    ORDER BY
        ingestion_time DESC, name, description, url, telephone,
        engagement_url, engagement_title, engagement_desc
)
