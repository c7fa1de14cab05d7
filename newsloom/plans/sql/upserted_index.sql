-- The index after upserting the documents in the enclosing statement's table `changed`.
SELECT changed.* EXCLUDE (updated_at, id) REPLACE (if(old.doc_key IS NULL, changed.url, old.url) AS url)
FROM changed LEFT JOIN search_docs old ON old.doc_key = changed.doc_key
QUALIFY row_number() OVER (PARTITION BY changed.doc_key ORDER BY updated_at DESC NULLS LAST, id) = 1
UNION ALL BY NAME
SELECT * FROM search_docs ANTI JOIN changed USING (doc_key)
