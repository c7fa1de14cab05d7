WITH usable AS MATERIALIZED ${usable_articles}, scores AS (
    SELECT viewed.id AS viewed_id, other.id, other.url, list_dot_product(viewed.unit, other.unit) AS score
    FROM usable viewed JOIN usable other ON other.id != viewed.id
    WHERE viewed.url IN (SELECT viewed_url FROM search_requests)
)
SELECT viewed_id, row_number() OVER (PARTITION BY viewed_id ORDER BY round(score, 9) DESC, id)::INT AS place, id, url, score
FROM scores
QUALIFY place <= 10
