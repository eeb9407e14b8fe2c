WITH recorded AS (
    SELECT mid, timezone('America/New_York', timezone('UTC', epoch_ms(ts))) AS clock, CAST(clock AS DATE) AS day
    FROM good_startups
    QUALIFY row_number() OVER (PARTITION BY mid, day ORDER BY arrived_us // 3000000, ts, uid NULLS LAST, msg_id) = 1
), matches AS (
    SELECT make_timestamp(max(greatest(d.arrived_us, o.arrived_us))) AS matched_at
    FROM good_details AS d
    JOIN good_orders AS o ON o.id = d.order_id AND abs(o.arrived_us - d.arrived_us) <= 30000000
    GROUP BY d.id
), facts AS (
    SELECT day, hour(clock) AS hour, day = min(day) OVER (PARTITION BY mid) AS is_new FROM recorded
    UNION ALL
    SELECT CAST(timezone('America/New_York', timezone('UTC', matched_at)) AS DATE), NULL, NULL FROM matches
), days AS (
    SELECT day, count(hour) AS dau, count(*) FILTER (is_new) AS new_mid, list(hour) AS hours,
        count(*) - count(hour) AS n_sales
    FROM facts
    GROUP BY day
)
SELECT CAST(day AS VARCHAR) AS local_date, dau, new_mid,
    [len([1 FOR seen IN hours IF seen = wanted]) FOR wanted IN range(24)] AS dau_by_hour, n_sales
FROM days
