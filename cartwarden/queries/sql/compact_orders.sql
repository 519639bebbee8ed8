SELECT
    created_date::DATE AS order_day,
    count(*) AS order_count,
    count(arrival_seq) AS streamed_orders,
    count(*) FILTER (status = 'frauds') AS fraud_cases,
    sum(coalesce(amount, 0))::BIGINT AS amount_total
FROM {{consume_orders}}
GROUP BY ALL
