WITH flagged AS (
    SELECT *, coalesce(try(json_keys(line_text) = ['value'] AND json_type(line_text, '$.value') = 'VARCHAR'), false) AS wrapped
    FROM archive_lines
    WHERE regexp_matches(line_text, '[^ \t]')
), texts AS (
    SELECT line_id, file_day, wrapped, if(wrapped, try(line_text ->> '$.value'), line_text) AS record_text FROM flagged
)
SELECT line_id, file_day, title, write_date, category, content, keywords, url, wrapped, malformed FROM ${parsed_records}
