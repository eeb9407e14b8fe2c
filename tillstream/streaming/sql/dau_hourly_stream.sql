WITH launches AS (
    SELECT *, ts = min(ts) OVER (PARTITION BY mid, log_date) AS is_first FROM good_startups
)
SELECT CAST(log_date AS VARCHAR) AS log_date, log_hour, count(DISTINCT mid) AS n_active,
    count(DISTINCT mid) FILTER (is_first) AS n_first,
    CAST(sum(n_first) OVER (PARTITION BY log_date ORDER BY log_hour) AS BIGINT) AS dau_so_far
FROM launches
GROUP BY log_date, log_hour
