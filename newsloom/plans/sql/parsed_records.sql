-- The six record fields in the column record_text of the enclosing statement's table `texts`.
SELECT * EXCLUDE (record_text, object),
       object ->> '$.title' AS title,
       object ->> '$.write_date' AS write_date,
       object ->> '$.category' AS category,
       object ->> '$.content' AS content,
       CASE WHEN json_type(object, '$.keywords') = 'ARRAY' THEN object ->> '$.keywords[*]' END AS keywords,
       object ->> '$.url' AS url,
       object IS NULL AS malformed
FROM (SELECT *, CASE WHEN try(json_type(record_text)) = 'OBJECT' THEN record_text END AS object FROM texts)
