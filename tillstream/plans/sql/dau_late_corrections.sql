WITH known AS (
    SELECT mid, log_date, make_timestamp(min(arrived_us)) AS known_at FROM good_startups GROUP BY ALL
)
SELECT log_date, count(*) FILTER (known_at < log_date + INTERVAL 24 HOURS) AS dau_at_midnight,
    count(*) FILTER (known_at < log_date + INTERVAL 25 HOURS) AS dau_after_1h,
    count(*) FILTER (known_at < log_date + INTERVAL 48 HOURS) AS dau_after_24h,
    count(*) AS dau_final, (dau_final - dau_at_midnight) / dau_final AS late_share
FROM known
GROUP BY log_date
