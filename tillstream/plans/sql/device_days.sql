-- Every device once for each day on which it was active.
SELECT DISTINCT mid, log_date, min(log_date) OVER (PARTITION BY mid) AS first_date
FROM good_startups
