WITH spaced AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts) AS idle_ms FROM good_events
), numbered AS (
    SELECT *, count(*) FILTER (idle_ms > 1800000) OVER (PARTITION BY mid ORDER BY ts) AS visit FROM spaced
)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_events,
    count(*) FILTER (evid = 'clickItem') AS n_clicks, count(*) FILTER (evid = 'coupon') AS n_coupons,
    count(DISTINCT uid) AS n_accounts
FROM numbered
GROUP BY mid, visit
