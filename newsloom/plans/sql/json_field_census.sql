WITH objects AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY origin) AS objects
    FROM (
        SELECT 'topic' AS origin, any_value(payload) AS text FROM topic_messages GROUP BY message_id
        UNION ALL SELECT 'landing', line_text FROM landing_lines
        UNION ALL SELECT 'archive', line_text FROM archive_lines
    )
    WHERE try(json_type(text)) = 'OBJECT'
), fields AS (
    SELECT origin, objects, unnest(json_keys(text)) AS field_name, unnest(json_type(text, '$.*')) AS kind FROM objects
)
SELECT origin, field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS n, count(*) / any_value(objects) AS share
FROM fields
GROUP BY ALL
