WITH placed AS (
    SELECT d.msg_id, d.id, d.order_id, d.arrived_us,
        count(*) FILTER (d.arrived_us - o.arrived_us BETWEEN 0 AND 30000000) > 0 AS at_once,
        min(o.arrived_us) FILTER (o.arrived_us > d.arrived_us) AS next_order_us
    FROM good_details AS d
    JOIN good_orders AS o ON o.id = d.order_id
    GROUP BY ALL
), waiting AS (
    -- The pause after a waiting line lasts until the next one joins it or the order comes.
    SELECT *,
        lead(arrived_us, 1, next_order_us) OVER (PARTITION BY order_id, next_order_us ORDER BY arrived_us)
            - arrived_us AS pause_us
    FROM placed
    WHERE NOT at_once AND next_order_us IS NOT NULL
)
SELECT msg_id AS detail_msg_id, id AS order_detail_id, order_id, 'order_first' AS match_kind,
    make_timestamp(arrived_us) AS matched_at
FROM placed
WHERE at_once
UNION ALL
SELECT msg_id, id, order_id, 'detail_first', make_timestamp(next_order_us)
FROM waiting
QUALIFY max(pause_us) OVER (PARTITION BY order_id, next_order_us ORDER BY arrived_us DESC) <= 30000000
