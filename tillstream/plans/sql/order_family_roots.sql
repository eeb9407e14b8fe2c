WITH RECURSIVE members AS (
    SELECT id, field['parent_order_id'] AS parent_id, total_amount FROM current_orders
), descended AS (
    SELECT id, id AS root_id, 0 AS depth, total_amount
    FROM members AS child
    ANTI JOIN members AS parent ON parent.id = child.parent_id
    UNION ALL
    SELECT child.id, root_id, depth + 1, child.total_amount
    FROM descended
    JOIN members AS child ON child.parent_id = descended.id
), families AS (
    SELECT root_id, count(*) AS family_size, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS family_amount
    FROM descended
    GROUP BY root_id
)
SELECT id AS order_id, root_id, depth, family_size, family_amount, root_id IS NULL AS in_loop
FROM members
LEFT JOIN descended USING (id)
LEFT JOIN families USING (root_id)
