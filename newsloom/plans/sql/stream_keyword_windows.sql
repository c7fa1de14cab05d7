WITH mentions AS (
    SELECT time_bucket(INTERVAL 6 HOUR, write_date) - to_hours(unnest([0, 6, 12, 18])) AS window_start, keyword
    FROM ${article_keywords}
)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, keyword)::INT AS place,
       keyword, count(*) AS n
FROM mentions
GROUP BY window_start, keyword
QUALIFY place <= 5
