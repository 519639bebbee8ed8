SELECT fact.*, name AS user_name, email FROM {{fact_orders}} AS fact LEFT JOIN stored_users USING (user_id)
