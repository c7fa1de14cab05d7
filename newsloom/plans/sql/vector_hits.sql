WITH queries AS MATERIALIZED (
    SELECT request_id, query_vector::DOUBLE[] AS vector, sqrt(list_sum([value * value FOR value IN vector])) AS size
    FROM search_requests
    WHERE len(vector) = 64 AND list_count(vector) = 64 AND isfinite(size) AND size > 0
), scores AS (
    SELECT request_id, id, usable.url, list_dot_product(vector, unit) / size AS score
    FROM queries JOIN ${allowed_articles} USING (request_id) JOIN ${usable_articles} AS usable USING (id)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 9) DESC, id)::INT AS place, id, url, score
FROM scores
