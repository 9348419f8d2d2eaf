-- uses: force_channels
SELECT *
FROM (
    SELECT id, engagement_url, engagement_title, engagement_desc, name, true AS listed, ingestion_time
    FROM force_channels
    UNION ALL
    SELECT id, 'N/A', 'Unknown', 'Not provided', coalesce(name, 'Unknown'), false, ingestion_time
    FROM police_forces f
    WHERE NOT EXISTS (SELECT 1 FROM force_channels c WHERE c.id IS NOT DISTINCT FROM f.id)
)
QUALIFY 1 = row_number() OVER (
    PARTITION BY id, engagement_url, engagement_title ORDER BY ingestion_time DESC, engagement_desc, name
)
