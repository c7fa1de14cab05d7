SELECT category, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, category NULLS FIRST)::INT AS place
FROM ${read_landing}
GROUP BY category
