WITH copies AS (
    SELECT *, (ts // 30000 + unnest(range(1, 11))) * 30000 AS window_end FROM good_events
)
SELECT mid, window_end,
    list_sort(list_distinct(list(uid) FILTER (evid = 'coupon'))) AS uids,
    list_sort(list_distinct(list(itemid) FILTER (evid = 'coupon'))) AS item_ids,
    count(*) AS n_events
FROM copies
GROUP BY mid, window_end
HAVING len(uids) >= 3 AND count(*) FILTER (evid = 'clickItem') = 0
