WITH records AS ${read_landing}, labels AS (
    SELECT file_day, 'total' AS section, NULL::VARCHAR AS label FROM records
    UNION ALL SELECT file_day, 'keyword', unnest(keywords) FROM records
    UNION ALL SELECT file_day, 'category', category FROM records
    UNION ALL SELECT file_day, 'hour', substring(write_date, 12, 2) FROM records
)
SELECT file_day, section,
       row_number() OVER (PARTITION BY file_day, section ORDER BY if(section = 'hour', 0, n) DESC, label NULLS FIRST)::INT AS place,
       label, n
FROM (SELECT file_day, section, label, count(*) AS n FROM labels GROUP BY ALL)
QUALIFY section != 'keyword' OR place <= 10
