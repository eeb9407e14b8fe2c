-- All rows of the five topics, repeats included.
SELECT 'startup' AS topic, msg_id, epoch_us(arrived_at) AS arrived_us, payload FROM startup_topic
UNION ALL SELECT 'event', msg_id, epoch_us(arrived_at), payload FROM event_topic
UNION ALL SELECT 'order', msg_id, epoch_us(arrived_at), payload FROM order_topic
UNION ALL SELECT 'detail', msg_id, epoch_us(arrived_at), payload FROM detail_topic
UNION ALL SELECT 'user', msg_id, epoch_us(arrived_at), payload FROM user_topic
