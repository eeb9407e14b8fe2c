-- Good order messages, typed, those that are replaced later included.
SELECT msg_id, arrived_us, field, field['id'] AS id, field['user_id'] AS user_id,
    field['order_status'] AS order_status, field['create_time'] AS create_time,
    TRY_CAST(regexp_extract(field['total_amount'], '^-?\d{1,12}(\.\d\d?)?$') AS DECIMAL(20, 2)) AS total_amount,
    epoch_ms(TRY_CAST(create_time AS TIMESTAMP)) AS created_ms, TRY_CAST(create_time[:10] AS DATE) AS create_date,
    create_time[12:13] AS create_hour
FROM messages
WHERE topic = 'order' AND reason IS NULL
