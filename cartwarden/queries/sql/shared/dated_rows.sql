-- The rows that the warehouse loads, with the value that goes into their table's control total.
SELECT table_name, created_date::DATE AS load_day, created_date, coalesce(value, 0) AS value
FROM (
    SELECT 'users' AS table_name, created_date, 0 AS value FROM stored_users
    UNION ALL SELECT 'products', created_date, price FROM stored_products
    UNION ALL SELECT 'vouchers', created_date, discount_value FROM stored_vouchers
    UNION ALL SELECT 'orders', created_date, amount FROM stored_orders
)
WHERE created_date IS NOT NULL
