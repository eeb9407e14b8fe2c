WITH seen AS (
    SELECT topic, member_name, count(*) AS n, min(executed_us) AS first_us, max(executed_us) AS last_us
    FROM (SELECT topic, executed_us, unnest(map_keys(new_row)) AS member_name FROM changed_rows)
    GROUP BY ALL
), totals AS (
    SELECT topic, count(*) AS n_images FROM changed_rows GROUP BY topic
)
SELECT MAP {'order': 'order_info', 'detail': 'order_detail', 'user': 'user_info'}[topic] AS source_table,
    member_name AS col_name, known.member_name IS NOT NULL AS declared, coalesce(n, 0) AS n_with,
    coalesce(n_images, 0) - n_with AS n_without,
    make_timestamp(first_us) AS first_seen, make_timestamp(last_us) AS last_seen
FROM seen
FULL JOIN declared_members AS known USING (topic, member_name)
LEFT JOIN totals USING (topic)
WHERE topic IN ('order', 'detail', 'user')
