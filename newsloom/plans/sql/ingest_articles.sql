WITH contents AS MATERIALIZED (
    SELECT message_id AS id, * FROM ${first_messages} ANTI JOIN articles USING (url)
)
SELECT url, (SELECT coalesce(max(id), 0) FROM articles) + row_number() OVER (ORDER BY message_id) AS id, message_id,
       title, writer, write_date, category, content, keywords, 1536 AS embedding_width
FROM contents JOIN ${winning_category} USING (id) JOIN ${best_keywords} USING (id)
UNION ALL
SELECT url, id, NULL, title, writer, write_date, category, content, keywords, len(embedding)::INT FROM articles
