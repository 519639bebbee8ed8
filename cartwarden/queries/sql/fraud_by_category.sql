SELECT *, {{shared/fraud_rate}} AS fraud_rate_percentage
FROM (
    SELECT category, count(*) AS total_transactions, count(*) FILTER (status = 'frauds') AS total_fraud_cases
    FROM {{fact_orders}}
    GROUP BY ALL
)
WHERE total_fraud_cases > 0
