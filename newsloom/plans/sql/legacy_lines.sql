SELECT file_path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line_text
FROM (SELECT file_path, regexp_split_to_array(file_text, '\r\n|\n|\r') AS lines FROM legacy_files)
