WITH RECURSIVE items AS (
    SELECT DISTINCT order_id, sku_id, count(DISTINCT order_id) OVER () AS n_all
    FROM current_details
    WHERE sku_id IS NOT NULL
), contained AS (
    -- Every frequent set with each basket that holds it, grown from the empty set by one SKU at a time.
    SELECT DISTINCT order_id, CAST([] AS VARCHAR[]) AS skus, n_all FROM items
    UNION ALL
    SELECT order_id, list_append(skus, sku_id), items.n_all
    FROM contained
    JOIN items USING (order_id)
    WHERE sku_id > coalesce(skus[-1], '')
    QUALIFY count(*) OVER (PARTITION BY skus, sku_id) >= greatest(3, items.n_all / 500)
)
SELECT skus, CAST(len(skus) AS INTEGER) AS set_size, count(*) AS n_baskets, count(*) / n_all AS support
FROM contained
WHERE len(skus) > 1
GROUP BY skus, n_all
