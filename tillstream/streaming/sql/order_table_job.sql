SELECT id, field['province_id'] AS province_id, field['consignee'] AS consignee,
    field['order_comment'] AS order_comment, field['consignee_tel'] AS consignee_tel, order_status,
    field['payment_way'] AS payment_way, user_id, field['img_url'] AS img_url,
    CAST(total_amount AS DOUBLE) AS total_amount, field['expire_time'] AS expire_time,
    field['delivery_address'] AS delivery_address, create_time, field['operate_time'] AS operate_time,
    field['tracking_no'] AS tracking_no, field['parent_order_id'] AS parent_order_id,
    field['out_trade_no'] AS out_trade_no, field['trade_body'] AS trade_body,
    CAST(create_date AS VARCHAR) AS create_date, create_hour
FROM current_orders
