WITH checked AS (
    SELECT 'users' AS table_name, length(user_id) > 50 OR greatest(length(name), length(email)) > 100 AS refused
    FROM stored_users
    UNION ALL
    SELECT 'products', greatest(length(product_id), length(category)) > 50 OR length(product_name) > 100
    FROM stored_products
    UNION ALL
    SELECT 'vouchers', length(voucher_code) > 50 OR length(voucher_name) > 100 OR length(discount_type) > 20
    FROM stored_vouchers
    UNION ALL
    SELECT 'orders', length(status) > 20
        OR greatest(length(order_id), length(user_id), length(product_id), length(voucher_code), length(country)) > 50
    FROM stored_orders
),
layouts(table_name, column_names) AS (VALUES
    ('users', 'user_id, name, email, created_date'),
    ('products', 'product_id, product_name, category, price, created_date'),
    ('vouchers', 'voucher_code, voucher_name, discount_type, discount_value, valid_until, created_date'),
    ('orders', 'order_id, user_id, product_id, quantity, amount, voucher_code, country, created_date, status')
)
SELECT
    table_name, split_part(column_names, ',', 1) AS key_column, column_names,
    count(checked.table_name) FILTER (refused IS NOT TRUE) AS row_count,
    count(*) FILTER (refused) AS refused_rows
FROM layouts LEFT JOIN checked USING (table_name)
GROUP BY ALL
