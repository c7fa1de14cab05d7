WITH sets AS (
    SELECT id, url, write_date, list_distinct([nullif(lower(keyword), '') FOR keyword IN keywords]) AS items FROM articles
), scores AS (
    SELECT viewed.id AS viewed_id, other.id, other.write_date,
           len(list_intersect(viewed.items, other.items))::INT AS shared,
           shared / len(list_distinct(viewed.items || other.items)) AS score
    FROM sets viewed JOIN sets other ON other.id != viewed.id AND list_has_any(viewed.items, other.items)
    WHERE viewed.url IN (SELECT viewed_url FROM search_requests)
)
SELECT viewed_id, row_number() OVER (PARTITION BY viewed_id ORDER BY score DESC, write_date DESC, id)::INT AS place,
       id, shared, score
FROM scores
QUALIFY place <= 10
