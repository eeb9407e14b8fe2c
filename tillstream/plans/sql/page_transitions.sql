SELECT pgid, npgid, count(*) AS n_moves, count(DISTINCT mid) AS n_devices,
    n_moves / sum(n_moves) OVER (PARTITION BY pgid) AS move_share
FROM good_events
WHERE pgid IS NOT NULL
GROUP BY pgid, npgid
