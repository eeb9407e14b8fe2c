WITH busiest AS (
    SELECT strftime(make_timestamp(arrived_us), '%Y-%m-%d') AS dt
    FROM deliveries
    WHERE topic = 'order'
    GROUP BY dt
    ORDER BY count(*) DESC, dt
    LIMIT 1
), shared AS (
    SELECT order_detail_id, count(*) AS n_shared
    FROM sale_token_index
    WHERE token IN ('smart', 'phone', '手', '机', 'pro')
    GROUP BY order_detail_id
), hits AS (
    SELECT *, row_number() OVER (ORDER BY n_shared DESC, order_detail_id) AS hit_no
    FROM sale_detail_job
    JOIN shared USING (order_detail_id)
    JOIN busiest USING (dt)
), per_mille AS (
    SELECT count(*) AS total, round(1000 * count(*) FILTER (user_gender = 'M') / greatest(total, 1)) AS men,
        round(1000 * count(*) FILTER (user_age < 20) / greatest(total, 1)) AS younger,
        round(1000 * count(*) FILTER (user_age > 30) / greatest(total, 1)) AS older
    FROM hits
)
SELECT total,
    CAST(to_json([
        {title: 'gender', options: [
            {name: 'male', value: men / 10},
            {name: 'female', value: floor((1000 - men) / 10 + 0.5)}
        ]},
        {title: 'age', options: [
            {name: 'under_20', value: younger / 10},
            {name: 'over_30', value: older / 10},
            {name: 'from_20_to_30', value: floor((1000 - younger - older) / 10 + 0.5)}
        ]}
    ]) AS VARCHAR) AS stat,
    hits.* EXCLUDE (index_date, hit_no) REPLACE (CAST(n_shared AS INTEGER) AS n_shared)
FROM per_mille
LEFT JOIN hits ON hit_no BETWEEN 6 AND 10
