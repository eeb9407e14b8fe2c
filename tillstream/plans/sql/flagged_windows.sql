-- The 30-second windows of arrival time, one every 3 seconds, in which a device breaks the coupon rule.
WITH copies AS (
    SELECT *, (arrived_us // 3000000 + unnest(range(1, 11))) * 3000 AS window_end FROM good_events
)
SELECT mid, window_end,
    list_sort(list_distinct(list(uid) FILTER (evid = 'coupon'))) AS uids,
    list_sort(list_distinct(list(itemid) FILTER (evid = 'coupon'))) AS item_ids,
    [entry[3] FOR entry IN list_sort(list((arrived_us, msg_id, evid)))] AS evids
FROM copies
GROUP BY mid, window_end
HAVING len(uids) >= 3 AND count(*) FILTER (evid = 'clickItem') = 0
