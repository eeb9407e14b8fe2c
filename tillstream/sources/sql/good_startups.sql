-- Good app launches, typed.
SELECT msg_id, arrived_us, field['mid'] AS mid, field['uid'] AS uid, field['appid'] AS appid, field['area'] AS area,
    field['os'] AS os, field['ch'] AS ch, field['type'] AS log_type, field['vs'] AS vs,
    TRY_CAST(field['ts'] AS BIGINT) AS ts,
    TRY(CAST(epoch_ms(ts) AS DATE)) AS log_date, TRY(strftime(epoch_ms(ts), '%H')) AS log_hour
FROM messages
WHERE topic = 'startup' AND reason IS NULL
