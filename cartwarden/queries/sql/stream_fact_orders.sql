SELECT
    order_id, user_id, product_id, quantity, amount, status, country,
    timezone('UTC', orders.created_date) AS created_at, category, product_name, price::BIGINT AS unit_price
FROM {{shared/first_arrivals}} AS orders LEFT JOIN stored_products USING (product_id)
