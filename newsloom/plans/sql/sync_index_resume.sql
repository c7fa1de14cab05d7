WITH changed AS (
    SELECT *, (
        SELECT min(clock)
        FROM unnest([TIMESTAMP '2025-05-27 12:00:00', TIMESTAMP '2025-05-27 23:50:00', TIMESTAMP '2025-05-28']) runs(clock)
        WHERE clock >= updated_at
    ) AS synced_at
    FROM ${article_documents}
    WHERE updated_at > TIMESTAMP '2025-05-27' AND updated_at <= TIMESTAMP '2025-05-28'
)
SELECT * FROM ${upserted_index}
