SELECT msg_id, make_timestamp(arrived_us) AS arrived_at, mid, uid, appid, area, os, ch, log_type, vs, ts,
    CAST(log_date AS VARCHAR) AS log_date, log_hour
FROM good_startups
