WITH hits AS (
    SELECT request_id, articles.* FROM ${text_hits} JOIN articles USING (id)
), labels AS (
    SELECT request_id, 'category' AS facet, category AS label FROM hits
    UNION ALL SELECT request_id, 'day', strftime(write_date, '%Y-%m-%d') FROM hits
    UNION ALL SELECT request_id, 'keyword', unnest(list_distinct(keywords)) FROM hits
)
SELECT request_id, facet, label, count(*) AS n
FROM labels
GROUP BY request_id, facet, label
QUALIFY facet != 'keyword' OR row_number() OVER (PARTITION BY request_id, facet ORDER BY n DESC, label) <= 10
