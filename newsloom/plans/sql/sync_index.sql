WITH changed AS (SELECT * FROM ${article_documents} WHERE updated_at > TIMESTAMP '2025-05-27 23:50:00')
SELECT * FROM ${upserted_index}
