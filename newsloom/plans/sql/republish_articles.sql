SELECT url, title, writer, strftime(write_date, '%Y-%m-%dT%H:%M:%S') AS write_date, category, content,
       list_filter(coalesce(keywords, []), lambda keyword: keyword IS NOT NULL) AS keywords
FROM articles
