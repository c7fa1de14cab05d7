SELECT a.write_date::DATE AS file_day, title, strftime(a.write_date, '%Y-%m-%d %H:%M:%S') AS write_date,
       category, content, coalesce(keywords, []) AS keywords, url
FROM articles a ANTI JOIN ${zone_records} USING (url)
