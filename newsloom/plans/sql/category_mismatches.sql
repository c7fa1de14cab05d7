WITH cells AS MATERIALIZED (
    SELECT id, category, generate_subscripts(unit, 1) AS position, unnest(unit) AS value FROM ${usable_articles}
), centres AS (
    SELECT category AS suggested, position, avg(value) AS mean FROM cells GROUP BY ALL
), scores AS (
    SELECT id, category, suggested, coalesce(sum(value * mean) / nullif(sqrt(sum(mean * mean)), 0), 0) AS score
    FROM cells JOIN centres USING (position)
    GROUP BY ALL
)
SELECT id, category, suggested, max(score) FILTER (suggested = category) OVER (PARTITION BY id) AS own_score,
       score AS suggested_score
FROM scores
QUALIFY row_number() OVER (PARTITION BY id ORDER BY round(score, 9) DESC, suggested) = 1 AND score - own_score > 0.05
