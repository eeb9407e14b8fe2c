SELECT create_date AS dt, user_id, sku_id, gender AS user_gender,
    CAST(coalesce(trunc((create_date - born) / 365), 0) AS INTEGER) AS user_age, user_level,
    CAST(coalesce(sum(sku_num), 0) AS BIGINT) AS sku_num, count(DISTINCT order_id) AS order_count,
    CAST(coalesce(sum(order_price * sku_num), 0) AS DOUBLE) AS order_amount
FROM order_lines
LEFT JOIN current_users AS u ON u.id = user_id
WHERE user_id IS NOT NULL AND sku_id IS NOT NULL
GROUP BY ALL
