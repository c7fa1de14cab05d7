WITH runs AS (
    SELECT request_id, unnest(regexp_extract_all(lower(keyword_fragment), '[\p{L}\p{Nd}]{2,}')) AS run FROM search_requests
), fragments AS (
    SELECT request_id, flatten(list([substring(run, start, 3) FOR start IN range(1, length(run))])) AS grams FROM runs GROUP BY ALL
), matched AS (
    SELECT request_id, id, write_date,
           list_filter(keywords, lambda item: list_bool_and([contains(lower(item), gram) FOR gram IN grams]))[1] AS keyword
    FROM ${allowed_articles} JOIN fragments USING (request_id)
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY write_date DESC, id)::INT AS place, id, keyword,
       count(*) OVER (PARTITION BY request_id) AS matches
FROM matched
WHERE keyword IS NOT NULL
QUALIFY place <= 10
