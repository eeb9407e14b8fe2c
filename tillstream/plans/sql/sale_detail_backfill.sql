SELECT l.id AS order_detail_id, l.order_id, order_status, create_time, user_id, sku_id, gender AS user_gender,
    CAST(coalesce(trunc((create_date - born) / 365), 0) AS INTEGER) AS user_age, user_level,
    CAST(order_price AS DOUBLE) AS sku_price, sku_name, create_time[:10] AS dt,
    l.id NOT IN (SELECT order_detail_id FROM sale_detail_job) AS missed_by_stream
FROM order_lines AS l
LEFT JOIN current_users AS u ON u.id = user_id
