WITH images AS (
    SELECT * EXCLUDE (row_images), unnest(row_images) AS image, unnest(range(len(row_images))) AS place
    FROM log_entries
    WHERE entry_type = 'ROWDATA'
)
SELECT entry_id, CAST(place AS INTEGER) AS row_pos, make_timestamp(executed_us) AS executed_at, source_table,
    event_type, image.before_cols, image.after_cols, coalesce(topic, 'dropped') AS topic
FROM images
