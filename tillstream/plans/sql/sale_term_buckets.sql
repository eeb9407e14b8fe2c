WITH terms AS (
    SELECT dt, unnest(['user_age', 'user_gender', 'user_level']) AS facet,
        unnest([CAST(user_age AS VARCHAR), user_gender, user_level]) AS term
    FROM sale_detail_job
)
SELECT dt, facet, term, count(*) AS n_sales,
    CAST(row_number() OVER (
        PARTITION BY dt, facet ORDER BY n_sales DESC, if(facet = 'user_age', TRY_CAST(term AS INTEGER), 0), term
    ) AS INTEGER) AS bucket_rank,
    bucket_rank <= 10 AS in_first_ten
FROM terms
WHERE term IS NOT NULL
GROUP BY dt, facet, term
