WITH summed AS (
    SELECT order_id AS id, count(*) AS n,
        CASE WHEN count(order_price * sku_num) = count(*) THEN sum(order_price * sku_num) END AS amount
    FROM current_details
    GROUP BY order_id
)
SELECT id AS order_id, CAST(total_amount AS DOUBLE) AS total_amount, coalesce(n, 0) AS n_lines,
    CAST(amount AS DOUBLE) AS lines_amount, CAST(total_amount - amount AS DOUBLE) AS difference,
    CASE
        WHEN msg_id IS NULL THEN 'no_order'
        WHEN n IS NULL THEN 'no_details'
        WHEN difference IS NULL THEN 'unreadable'
        WHEN difference = 0 THEN 'match'
        ELSE 'mismatch'
    END AS status
FROM current_orders
FULL JOIN summed USING (id)
