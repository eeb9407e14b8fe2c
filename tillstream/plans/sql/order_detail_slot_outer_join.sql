SELECT make_timestamp(coalesce(o.arrived_us, d.arrived_us) // 3000000 * 3000000) AS slot_start,
    coalesce(o.id, d.order_id) AS order_id, o.msg_id AS order_msg_id, d.msg_id AS detail_msg_id,
    d.id AS order_detail_id,
    CASE WHEN d.id IS NULL THEN 'order_only' WHEN o.id IS NULL THEN 'detail_only' ELSE 'both' END AS side
FROM good_orders AS o
FULL JOIN good_details AS d ON o.id = d.order_id AND o.arrived_us // 3000000 = d.arrived_us // 3000000
