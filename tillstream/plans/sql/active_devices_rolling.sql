SELECT days.log_date, count(*) FILTER (seen.log_date = days.log_date) AS dau,
    count(DISTINCT mid) FILTER (seen.log_date > days.log_date - 7) AS wau, count(DISTINCT mid) AS mau,
    dau / mau AS stickiness
FROM (SELECT DISTINCT log_date FROM device_days) AS days
JOIN device_days AS seen ON seen.log_date BETWEEN days.log_date - 29 AND days.log_date
GROUP BY days.log_date
