WITH messages AS (
    SELECT *, sent_at > lag(sent_at) OVER (PARTITION BY source_name ORDER BY sent_at) + INTERVAL 30 MINUTE AS starts_run
    FROM (SELECT DISTINCT message_id, source_name, sent_at FROM topic_messages)
), runs AS (
    SELECT source_name, min(sent_at) AS run_start, max(sent_at) AS run_end, count(*) AS messages
    FROM (SELECT *, count(*) FILTER (starts_run) OVER (PARTITION BY source_name ORDER BY sent_at) AS run FROM messages)
    GROUP BY source_name, run
)
SELECT *, lag(run_end) OVER (PARTITION BY source_name ORDER BY run_start) AS previous_end,
       coalesce(run_start > previous_end + INTERVAL 90 MINUTE, false) AS after_silence
FROM runs
