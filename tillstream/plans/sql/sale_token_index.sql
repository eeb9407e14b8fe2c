WITH split AS (
    -- Blanks around each Han character make it a run of its own.
    SELECT order_detail_id, dt,
        regexp_extract_all(regexp_replace(lower(sku_name), '(\p{Han})', ' \1 ', 'g'), '[\p{Han}\pL\p{Nd}]+') AS tokens
    FROM sale_detail_job
)
SELECT token, order_detail_id, dt, CAST(count(*) AS INTEGER) AS n_occurrences, name_length
FROM (SELECT *, unnest(tokens) AS token, CAST(len(tokens) AS INTEGER) AS name_length FROM split)
GROUP BY ALL
