WITH indexed AS (
    SELECT coalesce(d.url, d.doc_key) AS url,
           count(*) AS documents,
           count(*) FILTER (
               a.id IS NOT NULL AND (d.title, d.writer, d.category, d.content, coalesce(d.keywords, []))
                   IS DISTINCT FROM (a.title, a.writer, a.category, a.content, coalesce(a.keywords, []))
           ) AS stale
    FROM search_docs d LEFT JOIN articles a ON a.url = coalesce(d.url, d.doc_key)
    GROUP BY 1
), filed AS (
    SELECT url, count(*) FILTER (zone = 'landing') AS landed, count(*) FILTER (zone = 'archive') AS archived
    FROM ${zone_records}
    WHERE url IS NOT NULL
    GROUP BY url
)
SELECT url, id AS article_id,
       coalesce(documents, 0) AS index_docs, coalesce(stale, 0) AS stale_docs,
       coalesce(landed, 0) AS landing_records, coalesce(archived, 0) AS archive_records,
       id IS NOT NULL AND index_docs = 1 AND stale_docs = 0 AND landing_records + archive_records = 1 AS consistent
FROM articles FULL JOIN indexed USING (url) FULL JOIN filed USING (url)
