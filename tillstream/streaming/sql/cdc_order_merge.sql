WITH versions AS (
    SELECT field, 'NONE' AS last_change, NULL AS place FROM current_orders
    UNION ALL
    SELECT if(event_type = 'DELETE', old_row, new_row), event_type, [executed_us, entry_id, row_pos]
    FROM changed_rows
    WHERE source_table = 'order_info' AND (event_type = 'DELETE' OR (
        event_type IN ('INSERT', 'UPDATE') AND length(new_row['create_time']) = 19
        AND CAST(TRY_CAST(new_row['create_time'] AS TIMESTAMP) AS VARCHAR) = new_row['create_time']))
)
SELECT field['id'] AS id, nullif(field['user_id'], '') AS user_id, nullif(field['order_status'], '') AS order_status,
    TRY_CAST(regexp_extract(field['total_amount'], '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS total_amount,
    field['create_time'] AS create_time, nullif(field['operate_time'], '') AS operate_time,
    nullif(field['tracking_no'], '') AS tracking_no, last_change
FROM versions
WHERE field['id'] != ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC NULLS LAST) = 1 AND last_change != 'DELETE'
