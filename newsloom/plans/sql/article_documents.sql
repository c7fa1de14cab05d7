SELECT url AS doc_key, title, writer, strftime(write_date, '%Y-%m-%dT%H:%M:%S') AS write_date, category, content, url,
       keywords, updated_at, id
FROM articles
