SELECT
    order_id, user_id,
    count(*) OVER (by_time RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS orders_1h,
    count(*) OVER (by_time RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS orders_24h,
    coalesce(
        sum(amount) OVER (by_time RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND CURRENT ROW EXCLUDE GROUP), 0
    )::BIGINT AS amount_24h,
    count(*) FILTER (status = 'frauds') OVER (by_time RANGE UNBOUNDED PRECEDING EXCLUDE GROUP) AS prior_frauds
FROM stored_orders
WHERE user_id IS NOT NULL AND created_date IS NOT NULL
WINDOW by_time AS (PARTITION BY user_id ORDER BY created_date)
