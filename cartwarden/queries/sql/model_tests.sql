WITH stages(stage, cutoff) AS (VALUES ('stale', TIMESTAMP '2025-02-28'), ('fresh', 'infinity'::TIMESTAMP)),
tests AS (
    SELECT unnest([
        'users_loaded', 'products_loaded', 'orders_loaded', 'dim_users', 'dim_products', 'fact_orders',
        'fact_user_known', 'fact_product_known', 'user_mart', 'product_mart', 'summary_mart'
    ]) AS test_name
),
stored AS (
    SELECT 'users_loaded' AS load_test, 'dim_users' AS model_test, created_date FROM stored_users
    UNION ALL SELECT 'products_loaded', 'dim_products', created_date FROM stored_products
    UNION ALL SELECT 'orders_loaded', 'fact_orders', created_date FROM stored_orders
),
built AS (SELECT * FROM stages, LATERAL {{shared/built_orders}}),
cases AS (
    SELECT
        if(stage = 'fresh', 1, -1) AS side,
        unnest(['user_mart', 'product_mart', 'summary_mart']) AS test_name,
        unnest([user_group, product_group, []]) AS mart_group
    FROM built
    WHERE is_fraud
),
failed(stage, test_name) AS (
    SELECT stage, load_test FROM stages, stored WHERE created_date IS NULL
    UNION ALL SELECT stage, model_test FROM stages, stored WHERE created_date >= cutoff
    UNION ALL SELECT stage, 'fact_user_known' FROM built WHERE NOT user_known
    UNION ALL SELECT stage, 'fact_product_known' FROM built WHERE NOT product_known
    UNION ALL SELECT 'stale', test_name FROM cases GROUP BY test_name, mart_group HAVING sum(side) <> 0
)
SELECT stage, test_name, count(failed.stage) AS failures, failures = 0 AS passed
FROM stages CROSS JOIN tests LEFT JOIN failed USING (stage, test_name)
GROUP BY stage, test_name
