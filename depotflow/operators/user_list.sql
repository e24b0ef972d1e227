-- Every user with mobile, name and role as stored.
SELECT mobile_number, user_name, user_type FROM users
