SELECT
    id,
    coalesce(name, 'Unknown') AS name,
    coalesce(description, 'Not available') AS description,
    coalesce(url, 'N/A') AS url,
    coalesce(telephone, 'N/A') AS telephone,
    coalesce(channel.url, 'N/A') AS engagement_url,
    coalesce(channel.title, 'Unknown') AS engagement_title,
    coalesce(channel.description, 'Not provided') AS engagement_desc,
    ingestion_time
FROM (SELECT *, unnest(engagement_methods) AS channel FROM police_forces)
