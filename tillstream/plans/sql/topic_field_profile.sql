WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY topic) AS n_objects FROM messages WHERE body IS NOT NULL
), written AS (
    SELECT topic, msg_id, n_objects, unnest(json_keys(body)) AS member_name,
        unnest(json_type(body, '$.*')) AS kind, unnest(json_extract_string(body, '$.*')) AS content,
        unnest(range(len(json_keys(body)))) AS place
    FROM objects
), members AS (
    SELECT * FROM written QUALIFY place = max(place) OVER (PARTITION BY topic, msg_id, member_name)
)
SELECT topic, member_name, known.member_name IS NOT NULL AS declared, count(*) AS n_present,
    max(n_objects) - count(*) AS n_absent, count(*) FILTER (kind = 'NULL' OR content = '') AS n_empty,
    count(*) FILTER (kind NOT IN ('NULL', 'VARCHAR')) AS n_not_string
FROM members
LEFT JOIN declared_members AS known USING (topic, member_name)
GROUP BY ALL
