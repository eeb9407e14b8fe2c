SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY n_shared DESC, order_detail_id) AS hit_no,
    order_detail_id, n_shared, sku_name, sku_price
FROM search_hits
JOIN search_requests USING (request_id)
WHERE startpage >= 1 AND page_size >= 1
QUALIFY (hit_no - 1) // page_size + 1 = startpage
