WITH actives AS (
    SELECT log_date AS dt, log_date = min(log_date) OVER (PARTITION BY mid) AS is_new FROM dau_job
), devices AS (
    SELECT dt, count(*) AS dau, count(*) FILTER (is_new) AS new_mid FROM actives GROUP BY dt
), revenue AS (
    SELECT create_time[:10] AS dt, sum(total_amount) AS order_amount FROM current_orders GROUP BY dt
)
SELECT dt, unnest(['dau', 'new_mid', 'order_amount']) AS id,
    unnest(['Active devices', 'New devices', 'Order amount']) AS name,
    CAST(unnest([coalesce(dau, 0), coalesce(new_mid, 0), order_amount]) AS DOUBLE) AS value
FROM devices
FULL JOIN revenue USING (dt)
