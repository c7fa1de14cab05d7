SELECT * FROM ${valid_messages} QUALIFY message_id = min(message_id) OVER (PARTITION BY url)
