WITH texts AS (
    SELECT line_text AS record_text
    FROM ${legacy_lines}
    WHERE ends_with(file_path, '.json') AND regexp_matches(line_text, '[^ \t]')
)
SELECT title, content, write_date, category, keywords, url FROM ${parsed_records}
