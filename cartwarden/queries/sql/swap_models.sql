WITH stages AS (
    SELECT unnest(['before', 'during', 'failed']) AS stage, TIMESTAMP '2025-02-16' AS cutoff
    UNION ALL SELECT 'rebuilt', 'infinity'::TIMESTAMP
),
counted AS (
    SELECT
        stage, cutoff, count(order_id) AS orders, count(*) FILTER (is_fraud) AS frauds,
        count(DISTINCT user_group) FILTER (is_fraud) AS user_groups,
        count(DISTINCT product_group) FILTER (is_fraud) AS product_groups
    FROM stages LEFT JOIN LATERAL {{shared/built_orders}} ON true
    GROUP BY ALL
)
SELECT stage, model_name, row_count, fraud_cases
FROM counted, LATERAL (
    SELECT 'dim_users', count(*), NULL::BIGINT FROM stored_users WHERE created_date < cutoff
    UNION ALL SELECT 'dim_products', count(*), NULL FROM stored_products WHERE created_date < cutoff
    UNION ALL SELECT 'fact_orders', orders, frauds
    UNION ALL SELECT 'mart_fraud_analysis', user_groups, frauds
    UNION ALL SELECT 'mart_fraud_by_product', product_groups, frauds
    UNION ALL SELECT 'mart_total_saved_grand', 1, frauds
) models(model_name, row_count, fraud_cases)
