SELECT message_id,
       CASE WHEN url IS NULL THEN 'rejected' WHEN id IS NOT NULL THEN 'known' WHEN message_id = lowest THEN 'new' ELSE 'repeat' END AS outcome,
       id AS article_id,
       if(outcome IN ('new', 'repeat'), lowest, NULL) AS first_message_id
FROM (SELECT message_id, url, min(message_id) OVER (PARTITION BY url) AS lowest FROM ${validate_messages})
LEFT JOIN articles USING (url)
