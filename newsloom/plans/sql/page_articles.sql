SELECT id, position // 100 + 1 AS page_no, (position % 100 + 1)::INT AS place, url, title
FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS position FROM articles)
