SELECT index_date, dt, count(*) AS n_sales, count(DISTINCT order_id) AS n_orders,
    count(*) - count(user_gender) AS n_no_gender, CAST(sum(CAST(sku_price AS DECIMAL(14, 2))) AS DOUBLE) AS price_sum
FROM sale_detail_job
GROUP BY ALL
