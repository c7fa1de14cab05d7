-- The points per category of each row of the enclosing statement's table `contents`.
WITH cues AS (
    SELECT term, category, max(weight) AS weight FROM lexicon WHERE kind = 'cue' AND category IS NOT NULL AND weight > 0 GROUP BY ALL
), found AS (
    SELECT id, category, sum(weight)::BIGINT AS points FROM ${content_words} JOIN cues USING (term) GROUP BY ALL
)
SELECT id, category, points, points / sum(points) OVER (PARTITION BY id) AS confidence,
       row_number() OVER (PARTITION BY id ORDER BY points DESC, category)::INT AS place
FROM found
UNION ALL
SELECT id, '기타', 0, 1, 1 FROM contents ANTI JOIN found USING (id)
