WITH pairs AS (
    SELECT d.id AS order_detail_id, d.order_id, o.order_status, o.create_time, o.user_id, d.sku_id, d.sku_name,
        d.order_price, greatest(d.arrived_us, o.arrived_us) AS matched_us,
        CAST(make_timestamp(matched_us) AS DATE) AS matched_on
    FROM good_details AS d
    JOIN good_orders AS o ON o.id = d.order_id AND abs(o.arrived_us - d.arrived_us) <= 30000000
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY matched_us DESC, d.msg_id DESC, o.msg_id DESC) = 1
)
SELECT order_detail_id, order_id, order_status, create_time, user_id, sku_id, u.gender AS user_gender,
    CAST(coalesce(trunc((matched_on - u.born) / 365), 0) AS INTEGER) AS user_age, u.user_level,
    CAST(order_price AS DOUBLE) AS sku_price, sku_name, create_time[:10] AS dt,
    CAST(matched_on AS VARCHAR) AS index_date
FROM pairs
LEFT JOIN good_users AS u ON u.id = user_id AND u.arrived_us <= matched_us
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY u.arrived_us DESC, u.msg_id DESC) = 1
