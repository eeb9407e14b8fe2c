SELECT topic, msg_id, make_timestamp(arrived_us) AS arrived_at, reason, payload
FROM messages
WHERE reason IS NOT NULL
