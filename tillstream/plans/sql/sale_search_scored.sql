WITH postings AS (
    SELECT *, count(DISTINCT order_detail_id) OVER () AS n_sales, sum(n_occurrences) OVER () / n_sales AS mean_length,
        count(*) OVER (PARTITION BY token) AS n_with
    FROM sale_token_index
)
SELECT order_detail_id, s.dt, sku_name,
    sum(ln(1 + (n_sales - n_with + 0.5) / (n_with + 0.5))
        * 2.2 * n_occurrences / (n_occurrences + 1.2 * (0.25 + 0.75 * name_length / mean_length))) AS score
FROM postings
JOIN sale_detail_job AS s USING (order_detail_id)
WHERE token IN ('smart', 'phone', '手', '机', 'pro')
GROUP BY ALL
