WITH kept AS (
    SELECT *, date_trunc('week', file_day)::DATE AS week_start
    FROM ${zone_records}
    WHERE url IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY zone, line_id) = 1
)
SELECT ['week_category', 'week', 'category', 'all'][grouping(week_start, category) + 1] AS level,
       week_start, category,
       count(*) AS articles,
       count(DISTINCT file_day) AS active_days,
       coalesce(len(list_distinct(flatten(list(keywords)))), 0) AS distinct_keywords
FROM kept
GROUP BY CUBE (week_start, category)
