SELECT id, login_name, user_level, birthday, gender, payload
FROM current_users
