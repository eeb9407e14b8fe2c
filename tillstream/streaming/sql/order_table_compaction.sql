SELECT kept.create_date, count(DISTINCT id) AS n_orders, count(*) - count(DISTINCT id) AS n_superseded,
    CAST(sum(kept.total_amount) FILTER (sent.msg_id = kept.msg_id) AS DOUBLE) AS order_amount
FROM current_orders AS kept
JOIN good_orders AS sent USING (id)
GROUP BY ALL
