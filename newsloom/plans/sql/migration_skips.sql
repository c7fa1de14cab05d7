WITH files AS (
    SELECT file_path,
           CASE WHEN NOT regexp_full_match(file_path, '(realtime|news_archive)/[^/]*\.json') THEN 'not_a_source_file'
                WHEN file_text IS NULL THEN 'unreadable' END AS reason
    FROM legacy_files
)
SELECT file_path, line_no, 'not_a_json_object' AS reason
FROM ${legacy_lines} JOIN files USING (file_path) ANTI JOIN ${migrate_zones} USING (file_path, line_no)
WHERE files.reason IS NULL AND regexp_matches(line_text, '[^\t-\r\x{85}\p{Z}]')
UNION ALL
SELECT file_path, NULL, reason FROM files WHERE reason IS NOT NULL
