WITH claims AS (
    SELECT e.msg_id, itemid, min(created_ms - ts) AS wait_ms
    FROM good_events AS e
    LEFT JOIN order_lines ON user_id = uid AND sku_id = itemid AND created_ms BETWEEN ts AND ts + 86400000
    WHERE evid = 'coupon' AND uid IS NOT NULL AND itemid IS NOT NULL
    GROUP BY ALL
)
SELECT itemid, count(*) AS n_claims, count(wait_ms) AS n_converted, n_converted / n_claims AS conversion_rate,
    avg(wait_ms) / 1000 AS mean_wait_s
FROM claims
GROUP BY itemid
