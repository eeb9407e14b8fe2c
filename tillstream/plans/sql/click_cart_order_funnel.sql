WITH clicked AS (
    SELECT log_date, uid, itemid, min(ts) AS start_ms, min(ts) + 86400000 AS end_ms
    FROM good_events
    WHERE evid = 'clickItem' AND uid IS NOT NULL AND itemid IS NOT NULL
    GROUP BY ALL
), carted AS (
    SELECT *, (
        SELECT min(ts) FROM good_events AS e
        WHERE evid = 'addCart' AND e.uid = j.uid AND e.itemid = j.itemid AND ts BETWEEN start_ms AND end_ms
    ) AS cart_ms
    FROM clicked AS j
), ordered AS (
    SELECT *, EXISTS (
        SELECT 1 FROM order_lines WHERE user_id = uid AND sku_id = itemid AND created_ms BETWEEN cart_ms AND end_ms
    ) AS is_ordered
    FROM carted
)
SELECT log_date, count(*) AS n_clicked, count(cart_ms) AS n_carted, count(*) FILTER (is_ordered) AS n_ordered
FROM ordered
GROUP BY log_date
