WITH moves AS (
    SELECT nullif(old_row['order_status'], '') AS from_status, nullif(new_row['order_status'], '') AS to_status,
        new_row['id'] AS id, new_row['create_time'] AS create_time, TRY_CAST(create_time AS TIMESTAMP) AS created_at,
        executed_us
    FROM changed_rows
    WHERE source_table = 'order_info' AND event_type = 'UPDATE'
)
SELECT from_status, to_status, count(*) AS n_moves, count(DISTINCT id) AS n_orders,
    avg(executed_us - epoch_us(created_at))
        FILTER (length(create_time) = 19 AND CAST(created_at AS VARCHAR) = create_time) / 1e6 AS mean_age_s
FROM moves
WHERE id != '' AND from_status != to_status
GROUP BY ALL
