-- uses: new_lines
SELECT data_type, file_name, reason, json_text FROM new_lines WHERE reason IS NOT NULL
