WITH days AS (
    SELECT file_day,
           count(*) FILTER (zone = 'archive') AS archive_before,
           count(*) FILTER (zone = 'landing') AS landing_before,
           count(DISTINCT url) AS urls,
           count(url) AS with_url,
           count(*) - count(url) AS without_url,
           file_day < DATE '2025-05-27' AND landing_before > 0 AS overdue
    FROM ${zone_records}
    GROUP BY file_day
)
SELECT file_day, archive_before, landing_before,
       if(overdue, urls, archive_before) AS archive_after,
       if(overdue, 0, landing_before) AS landing_after,
       if(overdue, without_url, 0) AS quarantined,
       if(overdue, with_url - urls, 0) AS duplicates
FROM days
