-- The declared field paths of each dataset, with the kind of JSON value that each takes.
SELECT data_type, kind, unnest(paths) AS path
FROM (VALUES
    ('Crimes', 'integer', ['id', 'location.street.id']),
    ('Crimes', 'object', ['location', 'location.street', 'outcome_status']),
    ('Crimes', 'scalar', [
        'persistent_id', 'category', 'context', 'location.latitude', 'location.longitude',
        'location.street.name', 'location_subtype', 'location_type', 'month', 'outcome_status.category',
        'outcome_status.date', 'ingestion_time'
    ]),
    ('Stop_and_Search', 'integer', ['location.street.id']),
    ('Stop_and_Search', 'object', ['outcome_object', 'location', 'location.street']),
    ('Stop_and_Search', 'boolean', [
        'involved_person', 'outcome_linked_to_object_of_search', 'removal_of_more_than_outer_clothing'
    ]),
    ('Stop_and_Search', 'scalar', [
        'datetime', 'age_range', 'gender', 'legislation', 'object_of_search', 'operation', 'operation_name',
        'outcome', 'outcome_object.id', 'outcome_object.name', 'location.latitude', 'location.longitude',
        'location.street.name', 'officer_defined_ethnicity', 'self_defined_ethnicity', 'type',
        'ingestion_time'
    ]),
    ('Police_Officers', 'array', ['engagement_methods']),
    ('Police_Officers', 'scalar', ['id', 'name', 'description', 'url', 'telephone', 'ingestion_time']),
    ('Crime_Categories', 'scalar', ['url', 'name', 'ingestion_time'])
) AS declared (data_type, kind, paths)
