SELECT msg_id, coalesce(field['id'], sha256(msg_id || ':' || payload)) AS doc_id, field['id'] AS source_id, payload
FROM messages
WHERE topic = 'detail' AND body IS NOT NULL
    AND regexp_full_match(field['order_price'], '-?\d{1,12}(\.\d\d?)?') IS NOT FALSE
QUALIFY source_id IS NULL OR row_number() OVER (PARTITION BY source_id ORDER BY arrived_us DESC, msg_id DESC) = 1
