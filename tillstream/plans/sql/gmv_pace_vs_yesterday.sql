WITH minutes AS (
    SELECT create_date, CAST(unnest(range(1440)) AS INTEGER) AS minute_of_day
    FROM (SELECT DISTINCT create_date FROM current_orders)
), curves AS (
    SELECT m.create_date, minute_of_day,
        coalesce(sum(sum(total_amount)) OVER (PARTITION BY m.create_date ORDER BY minute_of_day), 0) AS so_far
    FROM minutes AS m
    LEFT JOIN current_orders AS o
        ON o.create_date = m.create_date AND (created_ms - epoch_ms(o.create_date)) // 60000 = minute_of_day
    GROUP BY m.create_date, minute_of_day
)
SELECT t.create_date, t.minute_of_day, CAST(t.so_far AS DOUBLE) AS amount_so_far,
    CAST(coalesce(y.so_far, 0) AS DOUBLE) AS yesterday_so_far, amount_so_far / nullif(yesterday_so_far, 0) AS pace
FROM curves AS t
LEFT JOIN curves AS y ON y.create_date = t.create_date - 1 AND y.minute_of_day = t.minute_of_day
