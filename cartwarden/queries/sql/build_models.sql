WITH sizes(model_name, layer, row_count, holds_orders) AS (VALUES
    ('stg_users', 'staging', (SELECT count(*) FROM stored_users), false),
    ('stg_products', 'staging', (SELECT count(*) FROM stored_products), false),
    ('stg_orders', 'staging', (SELECT count(*) FROM stored_orders), true),
    ('dim_users', 'core', (SELECT count(*) FROM stored_users), false),
    ('dim_products', 'core', (SELECT count(*) FROM stored_products), false),
    ('fact_orders', 'core', (SELECT count(*) FROM stored_orders), true),
    ('mart_fraud_analysis', 'marts', (SELECT count(*) FROM {{fraud_by_user}}), true),
    ('mart_fraud_by_product', 'marts', (SELECT count(*) FROM {{fraud_by_product}}), true),
    ('mart_total_saved_grand', 'marts', 1, true)
)
SELECT
    model_name, layer, if(layer = 'staging', 'view', 'table') AS materialized, row_count,
    CASE WHEN holds_orders THEN (SELECT count(*) FROM stored_orders WHERE status = 'frauds') END AS fraud_cases
FROM sizes
