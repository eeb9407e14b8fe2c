WITH viewed AS (
    SELECT epoch_ms(ts - ts % 3600000) AS hour_start, itemid, count(*) AS n_clicks, count(DISTINCT mid) AS n_devices
    FROM good_events
    WHERE evid = 'clickItem' AND itemid IS NOT NULL
    GROUP BY ALL
)
SELECT hour_start,
    CAST(row_number() OVER (PARTITION BY hour_start ORDER BY n_clicks DESC, itemid) AS INTEGER) AS item_rank,
    itemid, n_clicks, n_devices
FROM viewed
QUALIFY item_rank <= 10
