-- Good app events, typed.
SELECT msg_id, arrived_us, field['mid'] AS mid, field['uid'] AS uid, field['appid'] AS appid, field['area'] AS area,
    field['os'] AS os, field['type'] AS log_type, field['evid'] AS evid, field['pgid'] AS pgid,
    field['npgid'] AS npgid, field['itemid'] AS itemid, TRY_CAST(field['ts'] AS BIGINT) AS ts,
    TRY(CAST(epoch_ms(ts) AS DATE)) AS log_date, TRY(strftime(epoch_ms(ts), '%H')) AS log_hour
FROM messages
WHERE topic = 'event' AND reason IS NULL
