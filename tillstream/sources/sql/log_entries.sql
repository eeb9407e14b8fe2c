-- Every entry of the change log once, with the topic that it is routed to, if any.
SELECT DISTINCT entry_id, epoch_us(executed_at) AS executed_us, entry_type, source_table, event_type, row_images,
    CASE
        WHEN entry_type != 'ROWDATA' THEN NULL
        WHEN source_table = 'order_info' AND event_type = 'INSERT' THEN 'order'
        WHEN source_table = 'order_detail' AND event_type = 'INSERT' THEN 'detail'
        WHEN source_table = 'user_info' AND event_type IN ('INSERT', 'UPDATE') THEN 'user'
    END AS topic
FROM cdc_entries
