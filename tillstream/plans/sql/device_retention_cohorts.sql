SELECT first_date AS cohort_date, CAST(log_date - first_date AS INTEGER) AS day_offset, cohort_size,
    count(*) AS n_active, count(*) / cohort_size AS retention
FROM (SELECT *, count(DISTINCT mid) OVER (PARTITION BY first_date) AS cohort_size FROM device_days)
GROUP BY first_date, log_date, cohort_size
