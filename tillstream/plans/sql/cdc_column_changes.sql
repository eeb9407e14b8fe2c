WITH named AS (
    SELECT *, unnest(list_distinct(map_keys(old_row) || map_keys(new_row))) AS col_name
    FROM changed_rows
    WHERE event_type = 'UPDATE' AND source_table IS NOT NULL
), compared AS (
    SELECT source_table, col_name, nullif(old_row[col_name], '') AS was, nullif(new_row[col_name], '') AS became
    FROM named
)
SELECT source_table, col_name, count(*) AS n_images, count(*) FILTER (was IS DISTINCT FROM became) AS n_changed,
    count(became) FILTER (was IS NULL) AS n_set, count(was) FILTER (became IS NULL) AS n_cleared
FROM compared
GROUP BY ALL
