-- The last good message of every order.
SELECT * FROM good_orders
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_us DESC, msg_id DESC) = 1
