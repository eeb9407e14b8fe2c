SELECT CAST(create_date AS VARCHAR) AS create_date, create_hour, count(*) AS n_orders,
    CAST(sum(total_amount) AS DOUBLE) AS order_amount
FROM current_orders
GROUP BY ALL
