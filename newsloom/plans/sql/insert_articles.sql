WITH accepted AS (
    SELECT *, object ->> '$.category' AS category
    FROM ${valid_messages} ANTI JOIN articles USING (url)
    WHERE json_type(object, '$.category') IS NULL OR length(object ->> '$.category') <= 50
    QUALIFY message_id = min(message_id) OVER (PARTITION BY url)
)
SELECT (SELECT coalesce(max(id), 0) FROM articles) + row_number() OVER (ORDER BY message_id) AS id,
       message_id, title, writer, write_date, coalesce(category, '기타') AS category, content, url,
       object ->> '$.keywords[*]' AS keywords,
       coalesce(json_array_length(object, '$.embedding'), 1536)::INT AS embedding_width
FROM accepted
