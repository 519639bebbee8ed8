SELECT
    order_id, user_id, name AS user_name, email, product_id, product_name, category, quantity, amount, country,
    created_at
FROM {{fact_orders}} LEFT JOIN stored_users USING (user_id)
WHERE status = 'frauds'
