-- Good order-line messages, typed, those that are replaced later included.
SELECT msg_id, arrived_us, field['id'] AS id, field['order_id'] AS order_id, field['sku_id'] AS sku_id,
    field['sku_name'] AS sku_name, field['img_url'] AS img_url,
    TRY_CAST(regexp_extract(field['order_price'], '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(20, 2)) AS order_price,
    TRY_CAST(regexp_extract(field['sku_num'], '^\d{1,9}$') AS INTEGER) AS sku_num
FROM messages
WHERE topic = 'detail' AND reason IS NULL
