-- The last good message of every order line.
SELECT * FROM good_details
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_us DESC, msg_id DESC) = 1
