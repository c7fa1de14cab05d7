-- Every article that holds a word of a request and meets its filters, with its BM25 score and place.
WITH texts AS (
    SELECT id, regexp_extract_all(lower(title), '[\p{L}\p{Nd}]+') || regexp_extract_all(lower(content), '[\p{L}\p{Nd}]+') AS words
    FROM articles
), postings AS (
    SELECT id, size, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT id, len(words) AS size, unnest(words) AS term FROM texts)
    GROUP BY id, size, term
), scores AS (
    SELECT request_id, id, sum(
        ln(1 + ((SELECT count(*) FROM texts) - df + 0.5) / (df + 0.5))
        * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / (SELECT avg(len(words)) FROM texts)))
    ) AS score
    FROM (SELECT DISTINCT request_id, unnest(regexp_extract_all(lower(query_text), '[\p{L}\p{Nd}]+')) AS term FROM search_requests)
    JOIN postings USING (term)
    GROUP BY request_id, id
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, id)::INT AS place, id, url, score
FROM scores JOIN ${allowed_articles} USING (request_id, id)
