-- uses: cleaned_searches
SELECT *
FROM cleaned_searches
QUALIFY 1 = row_number() OVER (
    PARTITION BY datetime, gender, object_of_search, street_name
    ORDER BY
        ingestion_time DESC, outcome, officer_ethnicity, self_ethnicity, age_range, file_name,
        involved_person NULLS FIRST, latitude NULLS FIRST, legislation, longitude NULLS FIRST,
        operation_name NULLS FIRST, outcome_id NULLS FIRST, outcome_linked_to_object_of_search, outcome_name,
        outer_clothing_removed, removal_of_more_than_outer_clothing NULLS FIRST, search_type
)
