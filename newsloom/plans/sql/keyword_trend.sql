WITH daily AS (
    SELECT news_day, keyword, count(*) AS n
    FROM (SELECT write_date::DATE AS news_day, unnest(keywords) AS keyword FROM articles)
    WHERE keyword IS NOT NULL
    GROUP BY ALL
)
SELECT today.*, today.n - coalesce(before.n, 0) AS delta
FROM daily today LEFT JOIN daily before ON before.keyword = today.keyword AND before.news_day = today.news_day - 1
