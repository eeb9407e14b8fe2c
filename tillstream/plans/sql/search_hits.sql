-- Every saved search with each sale that it finds.
WITH asked AS (
    SELECT *,
        regexp_extract_all(regexp_replace(lower(keyword), '(\p{Han})', ' \1 ', 'g'), '[\p{Han}\pL\p{Nd}]+') AS words
    FROM search_requests
), named AS (
    SELECT order_detail_id, list(token) AS tokens FROM sale_token_index GROUP BY ALL
)
SELECT request_id, s.*, CAST(coalesce(len(list_intersect(words, tokens)), 0) AS INTEGER) AS n_shared
FROM asked
JOIN sale_detail_job AS s USING (dt)
LEFT JOIN named USING (order_detail_id)
WHERE (coalesce(keyword, '') = '' OR n_shared > 0)
    AND (coalesce(asked.user_level, '') = '' OR asked.user_level = s.user_level)
