SELECT entry_type, source_table, event_type, coalesce(topic, 'dropped') AS topic, count(*) AS n_entries,
    CAST(coalesce(sum(len(row_images)), 0) AS BIGINT) AS n_images,
    CAST(coalesce(max(len(row_images)), 0) AS INTEGER) AS max_images
FROM log_entries
GROUP BY ALL
