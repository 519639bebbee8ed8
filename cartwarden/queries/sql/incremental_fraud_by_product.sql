SELECT *, {{shared/fraud_rate}} AS fraud_rate_percentage
FROM (
    SELECT
        category, product_name,
        count(*) AS total_transactions, count(*) FILTER (status = 'frauds') AS total_fraud_cases
    FROM {{consume_orders}} LEFT JOIN stored_products USING (product_id)
    GROUP BY ALL
)
WHERE total_fraud_cases > 0
