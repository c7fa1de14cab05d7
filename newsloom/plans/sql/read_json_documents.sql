WITH texts AS (
    SELECT file_path,
           CASE WHEN file_text IS NULL THEN 'unreadable'
                WHEN kind IS NULL THEN 'invalid'
                WHEN kind IN ('OBJECT', 'ARRAY') THEN lower(kind)
                ELSE 'scalar' END AS shape,
           CASE kind WHEN 'OBJECT' THEN 1
                     WHEN 'ARRAY' THEN len(list_filter(try(json_type(file_text, '$[*]')), lambda item: item = 'OBJECT'))
                     ELSE 0 END::INT AS records,
           file_text AS record_text
    FROM (SELECT *, try(json_type(file_text)) AS kind FROM legacy_files)
)
SELECT * EXCLUDE (malformed) FROM ${parsed_records}
