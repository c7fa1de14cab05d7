WITH mentions AS (
    SELECT id, keyword, count(*) OVER (PARTITION BY keyword) AS n FROM ${article_keywords}
)
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS together, a.n AS n_a, b.n AS n_b,
       count(*) * (SELECT count(*) FROM articles) / (a.n * b.n) AS lift
FROM mentions a JOIN mentions b ON a.id = b.id AND a.keyword < b.keyword
GROUP BY a.keyword, b.keyword, a.n, b.n
HAVING together >= 2
