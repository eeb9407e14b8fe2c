SELECT msg_id, mid, uid, CAST(log_date AS VARCHAR) AS log_date, ts
FROM good_startups
QUALIFY min(arrived_us) OVER (PARTITION BY mid, log_date) >= epoch_us(TIMESTAMP '2024-03-12 12:00:00')
