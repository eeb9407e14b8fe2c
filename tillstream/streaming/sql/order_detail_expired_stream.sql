SELECT 'order' AS side, msg_id, id AS order_id, NULL AS order_detail_id,
    make_timestamp(arrived_us + 30000000) AS expired_at
FROM good_orders AS o
ANTI JOIN good_details AS d ON o.id = d.order_id AND abs(o.arrived_us - d.arrived_us) <= 30000000
UNION ALL
SELECT 'detail', msg_id, order_id, id, make_timestamp(arrived_us + 30000000)
FROM good_details AS d
ANTI JOIN good_orders AS o ON o.id = d.order_id AND abs(o.arrived_us - d.arrived_us) <= 30000000
