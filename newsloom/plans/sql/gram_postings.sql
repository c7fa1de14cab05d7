-- The keyword grams of the enclosing statement's table `indexed`.
WITH runs AS (
    SELECT doc_key, unnest(regexp_extract_all(lower(keyword), '[\p{L}\p{Nd}]+')) AS run
    FROM (SELECT doc_key, unnest(keywords) AS keyword FROM indexed)
), sized AS (
    SELECT *, unnest([2, 3]) AS size FROM runs
)
SELECT doc_key, substring(run, start, size) AS gram, count(*) AS tf
FROM (SELECT *, unnest(range(1, length(run) - size + 2)) AS start FROM sized)
GROUP BY ALL
