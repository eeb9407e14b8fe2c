SELECT mid, window_end // 60000 AS alert_minute, mid || alert_minute AS doc_id, uids, item_ids, evids,
    window_end AS ts
FROM flagged_windows
QUALIFY window_end = max(window_end) OVER (PARTITION BY mid, alert_minute)
