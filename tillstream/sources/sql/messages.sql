-- Every message of the five topics once, with its fields as text and the reason if it is bad.
WITH checked AS (
    -- json_valid lets trailing commas, NaN and Infinity pass.
    SELECT DISTINCT topic, msg_id, arrived_us, payload,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
            AND NOT regexp_matches(regexp_replace(payload, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
        THEN payload END AS body
    FROM deliveries
), listed AS (
    -- Bare numbers are quoted so that they stay as written. Reversing lets a repeated name's last value win.
    SELECT *, list_reverse(json_keys(body)) AS member_names,
        list_reverse(json_extract_string(
            regexp_replace(body, '(\w"\s*:\s*)(-?\d[-+.\deE]*)', '\1"\2"', 'g'), '$.*')) AS member_texts
    FROM checked
), parsed AS (
    SELECT topic, msg_id, arrived_us, payload, body,
        map_from_entries([
            (name, nullif(member_texts[list_position(member_names, name)], ''))
            FOR name IN list_distinct(member_names)
        ]) AS field
    FROM listed
)
SELECT *,
    CASE
        WHEN coalesce(payload, '') = '' THEN 'empty'
        WHEN body IS NULL THEN 'not_object'
        WHEN topic IN ('startup', 'event') THEN CASE
            WHEN field['mid'] IS NULL THEN 'missing_key'
            WHEN regexp_full_match(field['ts'], '\d{1,13}') IS NOT TRUE THEN 'bad_time' END
        WHEN field['id'] IS NULL OR (topic = 'detail' AND field['order_id'] IS NULL) THEN 'missing_key'
        WHEN topic = 'order' AND (
            length(field['create_time']) = 19
            AND CAST(TRY_CAST(field['create_time'] AS TIMESTAMP) AS VARCHAR) = field['create_time']
        ) IS NOT TRUE THEN 'bad_time'
    END AS reason
FROM parsed
