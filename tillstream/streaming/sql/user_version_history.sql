WITH opening AS (
    SELECT * FROM good_users
    QUALIFY [login_name, user_level, birthday, gender] IS DISTINCT FROM
        lag([login_name, user_level, birthday, gender]) OVER (PARTITION BY id ORDER BY arrived_us, msg_id)
)
SELECT id, CAST(row_number() OVER history AS INTEGER) AS version_no, login_name, user_level, birthday, gender,
    make_timestamp(arrived_us) AS valid_from, make_timestamp(lead(arrived_us) OVER history) AS valid_to,
    valid_to IS NULL AS is_current
FROM opening
WINDOW history AS (PARTITION BY id ORDER BY arrived_us, msg_id)
