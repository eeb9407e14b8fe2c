SELECT s.* REPLACE (
    u.gender AS user_gender,
    CAST(coalesce(trunc((CAST(index_date AS DATE) - u.born) / 365), 0) AS INTEGER) AS user_age,
    u.user_level AS user_level
)
FROM sale_detail_job AS s
LEFT JOIN current_users AS u ON u.id = s.user_id
