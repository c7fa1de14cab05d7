WITH addressed AS (
    SELECT *, coalesce(url, if(regexp_matches(doc_key, '^https?://'), doc_key, NULL)) AS address,
           coalesce(address, doc_key) AS new_key
    FROM search_docs
)
SELECT new_key AS doc_key, title, writer, write_date, category, content, address AS url, keywords,
       count(*) OVER (PARTITION BY new_key) AS merged
FROM addressed
QUALIFY row_number() OVER (PARTITION BY new_key ORDER BY addressed.doc_key = new_key DESC, addressed.doc_key) = 1
