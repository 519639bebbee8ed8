SELECT product_id, product_name, category, price::BIGINT AS price, timezone('UTC', created_date) AS created_at
FROM stored_products
