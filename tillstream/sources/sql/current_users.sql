-- The last good message of every user.
SELECT * FROM good_users
QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrived_us DESC, msg_id DESC) = 1
