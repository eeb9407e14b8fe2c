-- Good user messages, with the birthday also as a date if it is a real one.
SELECT msg_id, arrived_us, payload, field['id'] AS id, field['login_name'] AS login_name,
    field['user_level'] AS user_level, field['birthday'] AS birthday, field['gender'] AS gender,
    CASE WHEN length(birthday) = 10 AND CAST(TRY_CAST(birthday AS DATE) AS VARCHAR) = birthday
        THEN TRY_CAST(birthday AS DATE) END AS born
FROM messages
WHERE topic = 'user' AND reason IS NULL
