SELECT id AS order_id, user_id, CAST(total_amount AS DOUBLE) AS total_amount,
    count(*) OVER (PARTITION BY id) AS n_alerts, ts AS alert_ts, mid
FROM current_orders
JOIN (SELECT mid, ts, unnest(uids) AS user_id FROM coupon_alert_job) USING (user_id)
WHERE created_ms BETWEEN ts AND ts + 86400000
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, mid) = 1
