-- Current order lines with their current order, whenever the two arrived.
SELECT d.*, o.user_id, o.order_status, o.create_time, o.created_ms, o.create_date
FROM current_details AS d
JOIN current_orders AS o ON o.id = d.order_id
