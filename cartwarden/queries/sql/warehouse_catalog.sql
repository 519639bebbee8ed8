WITH users AS (SELECT * FROM stored_users WHERE created_date IS NOT NULL),
products AS (SELECT * REPLACE (coalesce(price, 0) AS price) FROM stored_products WHERE created_date IS NOT NULL),
vouchers AS (
    SELECT * REPLACE (coalesce(discount_value, 0) AS discount_value) FROM stored_vouchers WHERE created_date IS NOT NULL
),
orders AS (
    SELECT * REPLACE (coalesce(quantity, 0) AS quantity, coalesce(amount, 0) AS amount)
    FROM stored_orders
    WHERE created_date IS NOT NULL
),
dim_users AS (SELECT * RENAME (created_date AS created_at) FROM users),
dim_products AS (SELECT * RENAME (created_date AS created_at) FROM products),
fact_orders AS (
    SELECT o.* EXCLUDE (voucher_code) RENAME (created_date AS created_at), category, product_name, price AS unit_price
    FROM orders o LEFT JOIN products p ON o.product_id = p.product_id
),
profiles(table_name, column_name, counts) AS (
    SELECT 'users', * FROM (WITH profiled AS (FROM users) FROM {{shared/column_counts}})
    UNION ALL SELECT 'products', * FROM (WITH profiled AS (FROM products) FROM {{shared/column_counts}})
    UNION ALL SELECT 'vouchers', * FROM (WITH profiled AS (FROM vouchers) FROM {{shared/column_counts}})
    UNION ALL SELECT 'orders', * FROM (WITH profiled AS (FROM orders) FROM {{shared/column_counts}})
    UNION ALL SELECT 'dim_users', * FROM (WITH profiled AS (FROM dim_users) FROM {{shared/column_counts}})
    UNION ALL SELECT 'dim_products', * FROM (WITH profiled AS (FROM dim_products) FROM {{shared/column_counts}})
    UNION ALL SELECT 'fact_orders', * FROM (WITH profiled AS (FROM fact_orders) FROM {{shared/column_counts}})
)
SELECT
    table_name, column_name,
    CASE
        WHEN column_name IN ('created_date', 'created_at', 'valid_until') THEN 'timestamp'
        WHEN column_name IN ('price', 'unit_price', 'discount_value', 'quantity', 'amount') THEN 'integer'
        ELSE 'text'
    END AS data_kind,
    counts[1] AS row_count, counts[1] - counts[2] AS null_count, counts[3] AS distinct_count
FROM profiles
