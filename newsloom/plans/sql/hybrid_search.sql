WITH fused AS (
    SELECT *, coalesce(1 / (60 + text_place), 0) + coalesce(1 / (60 + vector_place), 0) AS score
    FROM (SELECT request_id, id, place AS text_place FROM ${text_hits} WHERE place <= 50)
    FULL JOIN (SELECT request_id, id, place AS vector_place FROM ${vector_hits} WHERE place <= 50) USING (request_id, id)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 12) DESC, id)::INT AS place,
       id, text_place, vector_place, score
FROM fused
QUALIFY place <= 10
