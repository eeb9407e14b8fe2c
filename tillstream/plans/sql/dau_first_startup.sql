SELECT mid, uid, appid, area, os, ch, log_type, vs, CAST(log_date AS VARCHAR) AS log_date, log_hour, ts,
    count(*) OVER (PARTITION BY mid, log_date) AS n_startups
FROM good_startups
QUALIFY row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, uid NULLS LAST, msg_id) = 1
