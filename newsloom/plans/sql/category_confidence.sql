WITH contents AS (SELECT id, content FROM articles) SELECT * FROM ${category_points}
