SELECT user_id, count(*) AS n_orders, CAST(coalesce(sum(total_amount), 0) AS DOUBLE) AS spend,
    epoch_ms(min(created_ms)) AS first_order_at, epoch_ms(max(created_ms)) AS last_order_at,
    CAST((SELECT max(create_date) FROM current_orders) - max(create_date) AS INTEGER) AS recency_days,
    rank() OVER (ORDER BY coalesce(sum(total_amount), 0) DESC) AS spend_rank
FROM current_orders
WHERE user_id IS NOT NULL
GROUP BY user_id
