-- The responses with their elements, which are null unless the body is an array of objects.
SELECT
    * EXCLUDE (document),
    CASE
        WHEN json_type(document) = 'ARRAY'
            AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0
        THEN json_extract(document, '$[*]')
    END AS elements
FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses)
