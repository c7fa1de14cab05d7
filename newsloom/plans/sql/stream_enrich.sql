WITH contents AS MATERIALIZED (
    SELECT message_id AS id, url, content FROM ${valid_messages}
), positions AS (
    SELECT id
    FROM ${content_words}
    GROUP BY id, ('0x' || md5(term)[1:8])::BIGINT % 1536
    HAVING sum(if(('0x' || md5(term)[9])::INT % 2 = 0, 1, -1)) != 0
)
SELECT id AS message_id, url, category, keywords, (SELECT count(*) FROM positions p WHERE p.id = contents.id)::INT AS nonzero_values
FROM contents JOIN ${winning_category} USING (id) JOIN ${best_keywords} USING (id)
