WITH replies AS (
    SELECT DISTINCT *, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' AS padding FROM model_replies
)
SELECT reply_id, article_id, task,
       CASE WHEN task = 'category' AND reply_text IS NOT NULL THEN coalesce(label, '기타') END AS category,
       CASE WHEN task = 'keywords' THEN list_filter(
           [regexp_replace(item, padding, '', 'g') FOR item IN string_split(reply_text, ',')], lambda item: item != ''
       ) END AS keywords
FROM replies LEFT JOIN ${category_labels} ON label = regexp_replace(reply_text, padding, '', 'g')
