WITH routed AS (
    SELECT topic, new_row AS field, new_row['id'] AS id, executed_us, [executed_us, entry_id, row_pos] AS place
    FROM changed_rows
    WHERE new_row['id'] != ''
), buyers AS (
    SELECT id, gender, user_level, birthday, arrived_us, false AS is_routed, [msg_id] AS place FROM good_users
    UNION ALL
    SELECT id, field['gender'], field['user_level'], field['birthday'], executed_us, true, place
    FROM routed
    WHERE topic = 'user'
), pairs AS (
    SELECT d.id AS order_detail_id, o.id AS order_id, o.field AS head, d.field AS line,
        greatest(d.executed_us, o.executed_us) AS matched_us, CAST(make_timestamp(matched_us) AS DATE) AS matched_on
    FROM routed AS d
    JOIN routed AS o ON o.id = d.field['order_id'] AND abs(o.executed_us - d.executed_us) <= 30000000
    WHERE d.topic = 'detail' AND o.topic = 'order' AND length(o.field['create_time']) = 19
        AND CAST(TRY_CAST(o.field['create_time'] AS TIMESTAMP) AS VARCHAR) = o.field['create_time']
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY matched_us DESC, d.place DESC, o.place DESC) = 1
)
SELECT order_detail_id, order_id, nullif(head['order_status'], '') AS order_status, head['create_time'] AS create_time,
    nullif(head['user_id'], '') AS user_id, nullif(line['sku_id'], '') AS sku_id, nullif(gender, '') AS user_gender,
    CASE WHEN length(birthday) = 10 AND CAST(TRY_CAST(birthday AS DATE) AS VARCHAR) = birthday
        THEN CAST(trunc((matched_on - TRY_CAST(birthday AS DATE)) / 365) AS INTEGER) ELSE 0 END AS user_age,
    nullif(user_level, '') AS user_level,
    TRY_CAST(regexp_extract(line['order_price'], '^-?\d{1,12}(\.\d\d?)?$') AS DOUBLE) AS sku_price,
    nullif(line['sku_name'], '') AS sku_name, head['create_time'][:10] AS dt, CAST(matched_on AS VARCHAR) AS index_date
FROM pairs
LEFT JOIN buyers ON buyers.id = head['user_id'] AND arrived_us <= matched_us
QUALIFY row_number() OVER (PARTITION BY order_detail_id ORDER BY arrived_us DESC, is_routed DESC, place DESC) = 1
