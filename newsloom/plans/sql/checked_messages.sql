-- Each distinct message with its verdict and its fields as written.
WITH objects AS (
    SELECT DISTINCT *, CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END AS object FROM topic_messages
), fields AS (
    SELECT *,
           object ->> '$.title' AS title, object ->> '$.writer' AS writer, object ->> '$.content' AS content,
           object ->> '$.url' AS url, object ->> '$.write_date' AS date_text,
           [coalesce(json_type(object, '$.' || name), 'NULL') FOR name IN ['title', 'writer', 'write_date', 'content', 'url']] AS kinds,
           regexp_extract(date_text, '(Z|[+-]\d\d:\d\d)$') AS zone,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
                THEN try_cast(left(date_text, length(date_text) - length(zone)) AS TIMESTAMP) END AS write_date
    FROM objects
)
SELECT * EXCLUDE (kinds, zone, date_text), nullif(replace(zone, 'Z', '+00:00'), '') AS utc_offset,
       CASE WHEN object IS NULL THEN 'not_json'
            WHEN 'NULL' IN kinds THEN 'missing_field'
            WHEN list_distinct(kinds) != ['VARCHAR']
              OR json_type(object, '$.category') NOT IN ('VARCHAR', 'NULL')
              OR json_type(object, '$.keywords') != 'ARRAY'
              OR json_type(object, '$.embedding') != 'ARRAY'
              OR NOT list_has_all(['VARCHAR'], json_type(object, '$.keywords[*]'))
              OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], json_type(object, '$.embedding[*]')) THEN 'wrong_type'
            WHEN write_date IS NULL THEN 'bad_date'
            WHEN length(title) > 200 OR length(url) > 200 OR length(writer) > 255 THEN 'too_long'
            ELSE 'valid' END AS verdict
FROM fields
