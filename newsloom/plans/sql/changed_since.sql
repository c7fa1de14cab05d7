SELECT id, url, title, category, updated_at FROM articles WHERE updated_at > TIMESTAMP '2025-05-27 23:50:00'
