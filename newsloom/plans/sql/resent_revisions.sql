SELECT url, count(*) AS messages, count(DISTINCT version) AS versions, count(*) FILTER (version != before) AS changes,
       min(message_id) AS first_message_id, max(message_id) AS last_message_id,
       arg_max(title, message_id) AS last_title,
       arg_min(version, message_id) != arg_max(version, message_id) AS outdated
FROM (
    SELECT *, [title, content] AS version, lag([title, content]) OVER (PARTITION BY url ORDER BY message_id) AS before
    FROM ${valid_messages}
)
GROUP BY url
HAVING versions > 1
