SELECT entry_id, row_pos, topic, nullif(new_row['id'], '') AS record_id,
    CAST(cardinality(new_row) AS INTEGER) AS n_members, CAST(to_json(new_row) AS VARCHAR) AS payload
FROM changed_rows
WHERE topic IS NOT NULL
