-- One row per article and distinct non-null keyword.
SELECT id, write_date, write_date::DATE AS news_day, category, unnest(list_distinct(keywords)) AS keyword FROM articles
