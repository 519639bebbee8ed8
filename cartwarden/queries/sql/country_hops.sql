SELECT
    order_id, user_id, country, created_date,
    lag(order_id) OVER by_time AS previous_order_id,
    lag(country) OVER by_time AS previous_country,
    lag(created_date) OVER by_time AS previous_date
FROM stored_orders
WHERE user_id IS NOT NULL AND created_date IS NOT NULL AND country <> ''
WINDOW by_time AS (PARTITION BY user_id ORDER BY created_date, order_id)
QUALIFY country <> previous_country AND created_date <= previous_date + INTERVAL 1 HOUR
