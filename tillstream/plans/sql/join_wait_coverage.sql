WITH gaps AS (
    SELECT d.id, min(abs(o.arrived_us - d.arrived_us)) / 1e6 AS gap_s
    FROM good_details AS d
    LEFT JOIN good_orders AS o ON o.id = d.order_id
    GROUP BY d.id
)
SELECT wait_s, count(id) AS n_details, count(*) FILTER (gap_s <= wait_s) AS n_matched,
    count(*) FILTER (gap_s > wait_s) AS n_too_late, count(id) - count(gap_s) AS n_no_order,
    n_matched / nullif(n_details, 0) AS matched_share
FROM (SELECT unnest([3, 10, 30, 60, 300, 3600]) AS wait_s)
LEFT JOIN gaps ON true
GROUP BY wait_s
