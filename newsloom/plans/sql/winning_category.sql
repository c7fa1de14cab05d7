SELECT id, coalesce(label, '기타') AS category, points
FROM ${category_points} LEFT JOIN ${category_labels} ON label = category
WHERE place = 1
