SELECT mid, ts AS first_ts, log_date AS first_date, uid, ch, os, area, vs,
    max(log_date) OVER (PARTITION BY mid) AS last_date,
    count(DISTINCT log_date) OVER (PARTITION BY mid) AS n_active_days
FROM good_startups
QUALIFY row_number() OVER (PARTITION BY mid ORDER BY ts, msg_id) = 1
