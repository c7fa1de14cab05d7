WITH postings AS (
    SELECT doc_key, term, sum(tf * if(field_name IN ('title', 'keywords'), 2, 1)) AS tf,
           count(*) OVER (PARTITION BY term) AS df
    FROM ${index_terms}
    WHERE field_name IN ('title', 'keywords', 'content', 'writer')
    GROUP BY doc_key, term
), lengths AS (
    SELECT doc_key, sum(tf) AS size FROM postings GROUP BY doc_key
), whole AS (
    SELECT count(*) AS n, (SELECT sum(size) FROM lengths) / count(*) AS mean_size FROM search_docs
), asked AS (
    SELECT *, unnest(list_distinct(regexp_extract_all(lower(query_text), '[\p{L}\p{Nd}]+'))) AS term
    FROM search_requests
), scores AS (
    SELECT request_id, doc_key,
           sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM asked JOIN postings USING (term) JOIN lengths USING (doc_key) JOIN search_docs USING (doc_key), whole
    WHERE (asked.category IS NULL OR asked.category = search_docs.category)
      AND (date_from IS NULL OR try_cast(write_date[1:10] AS DATE) >= date_from)
      AND (date_to IS NULL OR try_cast(write_date[1:10] AS DATE) <= date_to)
    GROUP BY request_id, doc_key
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, doc_key)::INT AS place,
       doc_key, score
FROM scores
QUALIFY place <= 10
