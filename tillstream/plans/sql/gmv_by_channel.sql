WITH attributed AS (
    SELECT create_date, total_amount, ts IS NOT NULL AS has_launch, ch
    FROM current_orders
    LEFT JOIN good_startups AS s ON uid = user_id AND ts <= created_ms
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY ts DESC, s.msg_id DESC) = 1
)
SELECT create_date, has_launch, ch, count(*) AS n_orders, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS order_amount
FROM attributed
GROUP BY ALL
