WITH daily AS (
    SELECT write_date::DATE AS day, category, count(*) AS articles FROM articles GROUP BY ALL
)
SELECT news_day, labels.category,
       sum(if(day = news_day AND daily.category = labels.category, articles, 0))::BIGINT AS n,
       n / sum(if(day = news_day, articles, 0)) AS share,
       sum(if(daily.category = labels.category, articles, 0)) / sum(articles) AS week_share
FROM (SELECT DISTINCT day AS news_day, unnest((SELECT list(DISTINCT category) FROM daily)) AS category FROM daily) AS labels
JOIN daily ON news_day - day BETWEEN 0 AND 6
GROUP BY news_day, labels.category
