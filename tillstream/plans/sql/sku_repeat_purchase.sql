WITH buyers AS (
    SELECT sku_id, user_id, list_sort(list(created_ms)) AS times
    FROM (SELECT DISTINCT sku_id, user_id, order_id, created_ms FROM order_lines)
    WHERE sku_id IS NOT NULL AND user_id IS NOT NULL
    GROUP BY ALL
)
SELECT sku_id, count(*) AS n_buyers, count(times[2]) AS n_repeat_buyers, n_repeat_buyers / n_buyers AS repeat_rate,
    avg(times[2] - times[1]) / 3600000 AS mean_hours_to_repeat
FROM buyers
GROUP BY sku_id
