-- The five keywords of each row of the enclosing statement's table `contents`, scored against the article table.
WITH frequencies AS (
    SELECT term, count(*) AS df
    FROM (SELECT unnest(list_distinct(regexp_extract_all(lower(content), '[\p{L}\p{Nd}]+'))) AS term FROM articles)
    GROUP BY term
), scores AS (
    SELECT id, term, count(*) * (1 + ln(((SELECT count(*) FROM articles) + 1) / (coalesce(df, 0) + 1))) AS score
    FROM ${content_words} LEFT JOIN frequencies USING (term)
    WHERE length(term) >= 2 AND regexp_matches(term, '\p{L}') AND term NOT IN (SELECT term FROM lexicon WHERE kind = 'stop')
    GROUP BY id, term, df
)
SELECT id, coalesce(keywords, []) AS keywords
FROM contents
LEFT JOIN (SELECT id, list(term ORDER BY round(score, 9) DESC, term)[1:5] AS keywords FROM scores GROUP BY id) USING (id)
