WITH texts AS (
    SELECT line_id, file_day, line_text AS record_text FROM landing_lines WHERE regexp_matches(line_text, '[^ \t]')
)
SELECT *, coalesce(NOT starts_with(write_date, file_day::VARCHAR), false) AS misfiled FROM ${parsed_records}
