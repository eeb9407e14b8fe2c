-- Every changed database row with its columns before and after as maps, in which NULL is empty text.
WITH images AS (
    SELECT * EXCLUDE (row_images), unnest(row_images) AS image, unnest(range(len(row_images))) AS row_pos
    FROM log_entries
    WHERE entry_type = 'ROWDATA'
), reversed AS (
    SELECT * EXCLUDE (image),
        list_reverse(coalesce(image.before_cols, [])) AS old_cols, [c.col_name FOR c IN old_cols] AS old_names,
        list_reverse(coalesce(image.after_cols, [])) AS new_cols, [c.col_name FOR c IN new_cols] AS new_names
    FROM images
)
SELECT entry_id, CAST(row_pos AS INTEGER) AS row_pos, executed_us, source_table, event_type, topic,
    map_from_entries([
        (name, coalesce(old_cols[list_position(old_names, name)].col_value, '')) FOR name IN list_distinct(old_names)
    ]) AS old_row,
    map_from_entries([
        (name, coalesce(new_cols[list_position(new_names, name)].col_value, ''))
        FOR name IN list_reverse(list_filter(new_names, lambda n, i: n IS NOT NULL AND list_position(new_names, n) = i))
    ]) AS new_row
FROM reversed
