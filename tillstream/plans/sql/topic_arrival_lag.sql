WITH lags AS (
    SELECT 'startup' AS topic, arrived_us, arrived_us // 1000 - ts AS lag_ms FROM good_startups
    UNION ALL SELECT 'event', arrived_us, arrived_us // 1000 - ts FROM good_events
    UNION ALL SELECT 'order', arrived_us, arrived_us // 1000 - created_ms FROM good_orders
)
SELECT topic, CAST(make_timestamp(arrived_us) AS DATE) AS arrival_date, count(*) AS n_messages,
    count(*) FILTER (lag_ms < 0) AS n_early, count(*) FILTER (lag_ms BETWEEN 0 AND 3000) AS n_prompt,
    count(*) FILTER (lag_ms BETWEEN 3001 AND 30000) AS n_to_30s,
    count(*) FILTER (lag_ms BETWEEN 30001 AND 3600000) AS n_to_1h, count(*) FILTER (lag_ms > 3600000) AS n_later,
    list_sort(list(lag_ms))[(count(*) + 1) // 2] AS median_lag_ms, max(lag_ms) AS max_lag_ms
FROM lags
GROUP BY ALL
