WITH RECURSIVE links AS (
    SELECT DISTINCT mid, uid FROM good_events WHERE evid = 'coupon' AND uid IS NOT NULL
), labelled (mid, ring_id) USING KEY (mid) AS (
    -- Each device takes over the least label of its neighbours until none is less than its own.
    SELECT DISTINCT mid, mid FROM links
    UNION ALL
    SELECT far.mid, min(changed.ring_id)
    FROM labelled AS changed
    JOIN links AS near ON near.mid = changed.mid
    JOIN links AS far ON far.uid = near.uid
    JOIN recurring.labelled AS known ON known.mid = far.mid AND changed.ring_id < known.ring_id
    GROUP BY far.mid
)
SELECT DISTINCT mid, ring_id, count(DISTINCT mid) OVER ring AS n_devices, count(DISTINCT uid) OVER ring AS n_accounts
FROM labelled
JOIN links USING (mid)
WINDOW ring AS (PARTITION BY ring_id)
