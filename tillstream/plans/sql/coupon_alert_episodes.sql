WITH spaced AS (
    SELECT mid, window_end, window_end - lag(window_end) OVER (PARTITION BY mid ORDER BY window_end) AS step_ms
    FROM flagged_windows
), numbered AS (
    SELECT *, count(*) FILTER (step_ms > 30000) OVER (PARTITION BY mid ORDER BY window_end) AS episode FROM spaced
), episodes AS (
    SELECT mid, (min(window_end) - 30000) * 1000 AS start_us, max(window_end) * 1000 AS end_us, count(*) AS n_windows
    FROM numbered
    GROUP BY mid, episode
)
SELECT mid, make_timestamp(start_us) AS episode_start, make_timestamp(end_us) AS episode_end, n_windows,
    count(*) AS n_coupons, list_sort(list_distinct(list(uid))) AS uids
FROM episodes
JOIN good_events USING (mid)
WHERE evid = 'coupon' AND arrived_us >= start_us AND arrived_us < end_us
GROUP BY ALL
