WITH daily AS (
    SELECT news_day, keyword, count(*) AS n FROM ${article_keywords} GROUP BY ALL
), candidates AS (
    SELECT today.*, coalesce(sum(before.n), 0)::BIGINT AS prior_n
    FROM daily today
    LEFT JOIN daily before ON before.keyword = today.keyword AND today.news_day - before.news_day BETWEEN 1 AND 7
    WHERE today.n >= 3
    GROUP BY ALL
)
SELECT news_day, row_number() OVER (PARTITION BY news_day ORDER BY 7 * n / (prior_n + 7) DESC, n DESC, keyword)::INT AS place,
       keyword, n, prior_n, 7 * n / (prior_n + 7) AS lift
FROM candidates
QUALIFY place <= 10
