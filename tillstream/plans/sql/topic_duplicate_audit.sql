WITH marked AS (
    SELECT topic, msg_id, CAST(make_timestamp(arrived_us) AS DATE) AS arrival_date,
        count(payload) OVER (PARTITION BY topic, payload ORDER BY arrived_us, msg_id) > 1 AS is_resent
    FROM messages
)
SELECT topic, arrival_date, count(*) AS n_rows, count(DISTINCT msg_id) AS n_messages,
    n_rows - n_messages AS n_redelivered, count(DISTINCT msg_id) FILTER (is_resent) AS n_resent
FROM deliveries
JOIN marked USING (topic, msg_id)
GROUP BY topic, arrival_date
