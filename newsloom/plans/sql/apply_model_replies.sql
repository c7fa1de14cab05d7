WITH winners AS (
    SELECT parsed.*
    FROM ${parse_model_replies} AS parsed JOIN model_replies raw USING (reply_id)
    WHERE reply_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY raw.article_id, raw.task ORDER BY replied_at DESC, reply_id DESC) = 1
), merged AS (
    SELECT id, updated_at, coalesce(c.category, a.category) AS new_category, coalesce(k.keywords, a.keywords) AS new_keywords,
           new_category IS DISTINCT FROM a.category OR new_keywords IS DISTINCT FROM a.keywords AS changed
    FROM articles a
    LEFT JOIN winners c ON c.article_id = id AND c.task = 'category'
    LEFT JOIN winners k ON k.article_id = id AND k.task = 'keywords'
)
SELECT id, new_category AS category, new_keywords AS keywords,
       if(changed, TIMESTAMP '2025-05-31', updated_at) AS updated_at, changed
FROM merged
