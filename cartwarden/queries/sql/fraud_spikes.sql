WITH daily AS (
    SELECT product_id, created_date::DATE AS order_day, count(*) AS fraud_cases
    FROM stored_orders
    WHERE status = 'frauds' AND product_id IS NOT NULL AND created_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    today.product_id, today.order_day, today.fraud_cases,
    coalesce(sum(before.fraud_cases), 0) / 14 AS baseline_mean,
    coalesce(max(before.fraud_cases), 0) AS baseline_max
FROM daily today
LEFT JOIN daily before ON before.product_id = today.product_id AND today.order_day - before.order_day BETWEEN 1 AND 14
WHERE today.fraud_cases >= 5 AND today.order_day >= (SELECT min(created_date)::DATE + 14 FROM stored_orders)
GROUP BY today.product_id, today.order_day, today.fraud_cases
HAVING today.fraud_cases * 14 > 3 * coalesce(sum(before.fraud_cases), 0)
