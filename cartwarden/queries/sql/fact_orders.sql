SELECT orders.*, category, product_name, price::BIGINT AS unit_price
FROM {{stg_orders}} AS orders LEFT JOIN stored_products USING (product_id)
