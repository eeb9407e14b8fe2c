WITH cells AS (
    SELECT CAST(log_date AS DATE) AS day, 'dau' AS id, log_hour AS hr, count(*) AS value FROM dau_job GROUP BY ALL
    UNION ALL
    SELECT create_date, 'order_amount', create_hour, sum(total_amount) FROM current_orders GROUP BY ALL
), curves AS (
    SELECT DISTINCT day, unnest(['dau', 'order_amount']) AS id FROM cells
), spine AS (
    SELECT *, printf('%02d', unnest(range(24))) AS hr FROM curves
)
SELECT CAST(s.day AS VARCHAR) AS dt, s.id, s.hr, CAST(coalesce(t.value, 0) AS DOUBLE) AS today,
    CAST(coalesce(y.value, 0) AS DOUBLE) AS yesterday
FROM spine AS s
LEFT JOIN cells AS t ON t.day = s.day AND t.id = s.id AND t.hr = s.hr
LEFT JOIN cells AS y ON y.day = s.day - 1 AND y.id = s.id AND y.hr = s.hr
