SELECT user_id, name, email, timezone('UTC', created_date) AS created_at FROM stored_users
