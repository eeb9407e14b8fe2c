SELECT today.log_date, count(*) AS dau, count(*) FILTER (today.log_date = today.first_date) AS n_new,
    count(previous.mid) AS n_retained, dau - n_new - n_retained AS n_resumed,
    (SELECT count(*) FROM device_days WHERE log_date = today.log_date - 1) - n_retained AS n_lapsed
FROM device_days AS today
LEFT JOIN device_days AS previous ON previous.mid = today.mid AND previous.log_date = today.log_date - 1
GROUP BY today.log_date
