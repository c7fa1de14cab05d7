WITH mentions AS (
    SELECT category, size, unnest(list_distinct(regexp_extract_all(lower(content), '[\p{L}\p{Nd}]+'))) AS term
    FROM (SELECT *, count(*) OVER (PARTITION BY category) AS size FROM articles)
), counts AS (
    SELECT category, size, term, count(*) AS inside, (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS outside
    FROM mentions
    WHERE term NOT IN (SELECT term FROM lexicon WHERE kind = 'stop')
    GROUP BY category, size, term
), weighted AS (
    SELECT *, ln((inside + 1) / (size + 2)) - ln((outside + 1) / ((SELECT count(*) FROM articles) - size + 2)) AS weight FROM counts
)
SELECT category, row_number() OVER (PARTITION BY category ORDER BY round(weight, 9) DESC, term)::INT AS place,
       term, inside, outside, weight
FROM weighted
WHERE inside >= 3 AND weight > 0.000001
QUALIFY place <= 50
