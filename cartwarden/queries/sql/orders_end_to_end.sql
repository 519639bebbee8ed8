SELECT *, {{shared/fraud_rate}} AS fraud_rate_percentage
FROM (
    SELECT
        category, product_name,
        count(*) AS total_transactions, count(*) FILTER (status = 'frauds') AS total_fraud_cases
    FROM (SELECT * FROM {{consume_orders}} WHERE created_date IS NOT NULL)
    LEFT JOIN (SELECT * FROM {{ingest_products}} WHERE created_date IS NOT NULL) USING (product_id)
    GROUP BY ALL
)
WHERE total_fraud_cases > 0
