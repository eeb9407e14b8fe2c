WITH copies AS (
    SELECT *, arrived_us // (window_s * 100000) + unnest(range(10)) AS window_no
    FROM (SELECT mid, uid, evid, arrived_us, unnest([30, 60, 300]) AS window_s FROM good_events)
), windows AS (
    SELECT window_s, mid, window_no, count(DISTINCT uid) FILTER (evid = 'coupon') AS n_accounts,
        count(*) FILTER (evid = 'clickItem') > 0 AS clicked
    FROM copies
    GROUP BY ALL
), variants AS (
    SELECT *, unnest([false, true]) AS click_voids
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS min_accounts FROM (SELECT unnest([30, 60, 300]) AS window_s))
)
SELECT v.window_s, min_accounts, click_voids, count(mid) AS n_windows, count(DISTINCT mid) AS n_devices
FROM variants AS v
LEFT JOIN windows AS w ON w.window_s = v.window_s AND n_accounts >= min_accounts AND NOT (click_voids AND clicked)
GROUP BY ALL
