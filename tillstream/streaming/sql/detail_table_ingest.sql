SELECT id, order_id, sku_id, sku_name, img_url, CAST(order_price AS DOUBLE) AS order_price, sku_num,
    CAST(order_price * sku_num AS DOUBLE) AS line_amount
FROM current_details
