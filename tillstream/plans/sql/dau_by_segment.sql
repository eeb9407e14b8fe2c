WITH devices AS (
    SELECT * FROM good_startups QUALIFY row_number() OVER (PARTITION BY mid, log_date ORDER BY ts, msg_id) = 1
)
SELECT log_date,
    ['area,os,ch', 'area,os', 'area,ch', 'area', 'os,ch', 'os', 'ch', 'all'][grouping(area, os, ch) + 1] AS dims,
    area, os, ch, count(*) AS dau
FROM devices
GROUP BY log_date, CUBE (area, os, ch)
