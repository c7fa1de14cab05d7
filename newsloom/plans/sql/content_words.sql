-- Every word occurrence in the enclosing statement's table `contents`.
SELECT id, unnest(regexp_extract_all(lower(content), '[\p{L}\p{Nd}]+')) AS term FROM contents
