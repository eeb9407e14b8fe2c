WITH jobs AS (
    SELECT 'dau_job' AS job, ['startup'] AS topics, count(*) AS n_rows FROM dau_job
    UNION ALL SELECT 'order_table_job', ['order'], count(*) FROM order_table_job
    UNION ALL SELECT 'user_dim_job', ['user'], count(*) FROM user_dim_job
    UNION ALL SELECT 'coupon_alert_job', ['event'], count(*) FROM coupon_alert_job
    UNION ALL SELECT 'sale_detail_job', ['order', 'detail'], count(*) FROM sale_detail_job
)
SELECT job, count(msg_id) AS n_messages, count(reason) AS n_bad, n_rows
FROM (SELECT job, unnest(topics) AS topic, n_rows FROM jobs)
LEFT JOIN messages USING (topic)
GROUP BY job, n_rows
