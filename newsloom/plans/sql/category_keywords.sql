WITH counts AS (
    SELECT date_trunc('week', news_day)::DATE AS week_start, category, keyword, count(*) AS n FROM ${article_keywords} GROUP BY ALL
), sizes AS (
    SELECT date_trunc('week', write_date)::DATE AS week_start, category, count(*) AS size FROM articles GROUP BY ALL
)
SELECT week_start, category, row_number() OVER (PARTITION BY week_start, category ORDER BY n DESC, keyword)::INT AS place,
       keyword, n, n / size AS coverage
FROM counts JOIN sizes USING (week_start, category)
QUALIFY place <= 10
