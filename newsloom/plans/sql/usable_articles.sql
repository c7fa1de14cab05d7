-- The articles with a usable embedding, and that embedding at unit length.
SELECT * EXCLUDE (size), [value / size FOR value IN embedding::DOUBLE[]] AS unit
FROM (SELECT *, sqrt(list_sum([value * value FOR value IN embedding::DOUBLE[]])) AS size FROM articles)
WHERE len(embedding) = 64 AND list_count(embedding) = 64 AND isfinite(size) AND size > 0
