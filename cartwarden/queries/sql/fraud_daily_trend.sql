SELECT *, {{shared/saved_rate}} AS saved_rate_percentage
FROM (
    SELECT
        created_date::DATE AS order_day,
        sum(if(status = 'frauds', amount, 0))::BIGINT AS total_saved_amount,
        sum(if(status = 'genuine', amount, 0))::BIGINT AS total_revenue,
        sum(amount)::BIGINT AS total_transaction_value,
        count(*) FILTER (status = 'frauds') AS total_fraud_cases
    FROM stored_orders
    GROUP BY ALL
)
