-- The landed lines, with their text as `record` where it is one JSON object.
SELECT *, if(json_type(if(json_valid(json_text), json_text, NULL)) = 'OBJECT', json_text, NULL) AS record
FROM landed_lines
