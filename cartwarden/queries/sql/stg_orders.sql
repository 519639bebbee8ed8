SELECT
    order_id, user_id, product_id, quantity::BIGINT AS quantity, amount::BIGINT AS amount, status, country,
    timezone('UTC', created_date) AS created_at
FROM stored_orders
