WITH per_mille AS (
    SELECT dt, user_level, count(*) AS total,
        count(*) FILTER (user_gender = 'M') AS n_male, round(1000 * n_male / total) AS men,
        count(*) FILTER (user_age < 20) AS n_under_20, round(1000 * n_under_20 / total) AS younger,
        count(*) FILTER (user_age > 30) AS n_over_30, round(1000 * n_over_30 / total) AS older
    FROM sale_detail_job
    GROUP BY dt, user_level
)
SELECT dt, user_level, total, n_male, n_under_20, n_over_30, men / 10 AS male,
    floor((1000 - men) / 10 + 0.5) AS female, younger / 10 AS under_20, older / 10 AS over_30,
    floor((1000 - younger - older) / 10 + 0.5) AS from_20_to_30
FROM per_mille
