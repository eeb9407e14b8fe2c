WITH per_mille AS (
    SELECT request_id, count(order_detail_id) AS total,
        round(1000 * count(*) FILTER (user_gender = 'M') / greatest(total, 1)) AS men,
        round(1000 * count(*) FILTER (user_age < 20) / greatest(total, 1)) AS younger,
        round(1000 * count(*) FILTER (user_age > 30) / greatest(total, 1)) AS older
    FROM search_requests
    LEFT JOIN search_hits USING (request_id)
    GROUP BY request_id
)
SELECT request_id, total, men / 10 AS male, floor((1000 - men) / 10 + 0.5) AS female, younger / 10 AS under_20,
    older / 10 AS over_30, floor((1000 - younger - older) / 10 + 0.5) AS from_20_to_30
FROM per_mille
