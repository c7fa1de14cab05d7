SELECT CASE WHEN file_day != DATE '2025-05-26' THEN records.zone WHEN url IS NULL THEN 'quarantine' ELSE 'archive' END AS zone,
       file_day, title, write_date, category, content, keywords, url
FROM ${zone_records} AS records
QUALIFY file_day != DATE '2025-05-26' OR url IS NULL
     OR row_number() OVER (PARTITION BY file_day, url ORDER BY records.zone, line_id) = 1
