WITH RECURSIVE links AS (
    SELECT DISTINCT mid, uid FROM good_events
), reached (mid, hops, nearest_source) USING KEY (mid) AS (
    SELECT DISTINCT mid, 0, mid FROM flagged_windows
    UNION ALL
    SELECT far.mid, min(frontier.hops) + 1, min(frontier.nearest_source)
    FROM reached AS frontier
    JOIN links AS near ON near.mid = frontier.mid
    JOIN links AS far ON far.uid = near.uid
    ANTI JOIN recurring.reached AS known ON known.mid = far.mid
    GROUP BY far.mid
)
SELECT * FROM reached
