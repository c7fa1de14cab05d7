-- The term postings of the enclosing statement's table `indexed`.
WITH keyword_items AS (
    SELECT doc_key, unnest(keywords) AS keyword FROM indexed
), analysed AS (
    SELECT doc_key, unnest(['title', 'writer', 'content']) AS field_name, unnest([title, writer, content]) AS text FROM indexed
    UNION ALL SELECT doc_key, 'keywords', keyword FROM keyword_items
), terms AS (
    SELECT doc_key, field_name, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS term FROM analysed
    UNION ALL SELECT doc_key, unnest(['url', 'category']), unnest([url, category]) FROM indexed
    UNION ALL SELECT doc_key, 'keywords.keyword', keyword FROM keyword_items
)
SELECT doc_key, field_name, term, count(*) AS tf FROM terms WHERE term IS NOT NULL GROUP BY ALL
