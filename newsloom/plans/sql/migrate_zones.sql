WITH texts AS (
    SELECT file_path, line_no, if(starts_with(file_path, 'realtime/'), 'landing', 'archive') AS zone,
           regexp_replace(line_text, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS record_text
    FROM ${legacy_lines}
    WHERE regexp_full_match(file_path, '(realtime|news_archive)/[^/]*\.json')
)
SELECT file_path, line_no, zone,
       try_cast(regexp_extract(write_date, '^\d{4}-\d\d-\d\d') AS DATE) AS file_day,
       title, write_date, category, content, keywords, url
FROM ${parsed_records}
WHERE NOT malformed
