WITH sized AS (
    SELECT topic, date_trunc('minute', make_timestamp(arrived_us)) AS minute_start, coalesce(strlen(payload), 0) AS size
    FROM deliveries
), minutes AS (
    SELECT unnest(generate_series(min(minute_start), max(minute_start), INTERVAL 1 MINUTE)) AS minute_start FROM sized
), cells AS (
    SELECT unnest(['startup', 'event', 'order', 'detail', 'user']) AS topic, minute_start FROM minutes
)
SELECT topic, minute_start, count(size) AS n_deliveries, CAST(coalesce(sum(size), 0) AS BIGINT) AS n_bytes,
    CAST(coalesce(max(size), 0) AS INTEGER) AS max_bytes
FROM cells
LEFT JOIN sized USING (topic, minute_start)
GROUP BY ALL
