WITH messages AS (
    SELECT *, topic_offset - lag(topic_offset) OVER (PARTITION BY topic_partition ORDER BY topic_offset, message_id) - 1 AS gap
    FROM (SELECT *, count(*) AS deliveries FROM topic_messages GROUP BY ALL)
)
SELECT topic_partition, date_trunc('hour', sent_at) AS hour_start,
       count(*) AS messages, (sum(deliveries) - count(*))::BIGINT AS redeliveries,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       coalesce(sum(gap) FILTER (gap > 0), 0)::BIGINT AS skipped_offsets,
       max(topic_offset) AS last_offset
FROM messages
GROUP BY ALL
