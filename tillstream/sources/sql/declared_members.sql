-- The members that the app and the shop's database send on each topic.
SELECT topic, unnest(members) AS member_name
FROM (VALUES
    ('startup', ['mid', 'uid', 'appid', 'area', 'os', 'ch', 'type', 'vs', 'ts']),
    ('event', ['mid', 'uid', 'appid', 'area', 'os', 'type', 'evid', 'pgid', 'npgid', 'itemid', 'ts']),
    ('order', [
        'id', 'province_id', 'consignee', 'order_comment', 'consignee_tel', 'order_status', 'payment_way', 'user_id',
        'img_url', 'total_amount', 'expire_time', 'delivery_address', 'create_time', 'operate_time', 'tracking_no',
        'parent_order_id', 'out_trade_no', 'trade_body'
    ]),
    ('detail', ['id', 'order_id', 'sku_name', 'sku_id', 'order_price', 'img_url', 'sku_num']),
    ('user', ['id', 'login_name', 'user_level', 'birthday', 'gender'])
) AS topics (topic, members)
