SELECT * EXCLUDE (updated_at, id) REPLACE (coalesce(keywords, []) AS keywords) FROM ${article_documents}
QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY updated_at DESC NULLS LAST, id) = 1
UNION ALL
SELECT * FROM search_docs WHERE doc_key NOT IN (SELECT url FROM articles)
