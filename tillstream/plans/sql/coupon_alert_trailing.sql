SELECT claim.msg_id, claim.mid, claim.uid, claim.ts, count(DISTINCT e.uid) FILTER (e.evid = 'coupon') AS n_accounts
FROM good_events AS claim
JOIN good_events AS e ON e.mid = claim.mid AND e.ts > claim.ts - 300000 AND e.ts <= claim.ts
WHERE claim.evid = 'coupon' AND claim.uid IS NOT NULL
GROUP BY ALL
HAVING n_accounts >= 3 AND count(*) FILTER (e.evid = 'clickItem') = 0
