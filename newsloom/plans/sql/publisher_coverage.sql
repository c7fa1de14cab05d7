WITH hosted AS (
    SELECT *, CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?#]*)', 1)) END AS host FROM articles
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY host, category) AS in_category FROM hosted
)
SELECT host, (SELECT min(source_name) FROM publishers p WHERE p.host = sized.host) AS source_name,
       count(*) AS articles, count(DISTINCT write_date::DATE) AS active_days, count(DISTINCT nullif(writer, '')) AS writers,
       avg(length(content)) AS mean_chars,
       first(category ORDER BY in_category DESC, category) AS top_category, max(in_category) / count(*) AS top_share
FROM sized
GROUP BY host
