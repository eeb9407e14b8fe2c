SELECT create_date AS dt,
    CAST(row_number() OVER (PARTITION BY dt ORDER BY sum(order_price * sku_num) DESC, sku_id) AS INTEGER) AS sku_rank,
    sku_id, CAST(sum(order_price * sku_num) AS DOUBLE) AS revenue, CAST(sum(sku_num) AS BIGINT) AS units,
    count(DISTINCT order_id) AS n_orders
FROM order_lines
WHERE sku_id IS NOT NULL AND order_price IS NOT NULL AND sku_num IS NOT NULL
GROUP BY create_date, sku_id
QUALIFY sku_rank <= 10
