-- uses: checked_lines, bronze_rows
SELECT * FROM checked_lines ANTI JOIN bronze_rows USING (data_type, file_name)
