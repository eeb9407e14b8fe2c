WITH placed AS (
    SELECT create_date, p.province_id, p.province_name, id, total_amount
    FROM current_orders
    LEFT JOIN provinces AS p ON p.province_id = field['province_id']
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT create_date) FROM current_orders)), province_id, province_name, NULL, NULL
    FROM provinces
)
SELECT create_date, province_id, province_name, count(id) AS n_orders,
    CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS order_amount
FROM placed
GROUP BY ALL
