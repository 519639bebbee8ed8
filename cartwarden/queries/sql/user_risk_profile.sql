WITH islands AS (
    SELECT
        user_id, status,
        row_number() OVER (PARTITION BY user_id ORDER BY created_date, order_id)
            - row_number() OVER (PARTITION BY user_id, status ORDER BY created_date, order_id) AS island
    FROM stored_orders
    WHERE created_date IS NOT NULL
),
runs AS (
    SELECT user_id, max(orders) AS longest
    FROM (SELECT user_id, count(*) AS orders FROM islands WHERE status = 'frauds' GROUP BY user_id, island)
    GROUP BY ALL
),
usual AS (
    SELECT user_id, country AS usual_country
    FROM stored_orders
    WHERE country IS NOT NULL
    GROUP BY user_id, country
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, country) = 1
)
SELECT
    user_id,
    count(order_id) AS order_count,
    count(*) FILTER (status = 'frauds') AS fraud_cases,
    coalesce(sum(amount) FILTER (status = 'frauds'), 0)::BIGINT AS fraud_amount,
    min(o.created_date) FILTER (status = 'frauds') AS first_fraud_at,
    max(o.created_date) FILTER (status = 'frauds') AS last_fraud_at,
    count(DISTINCT country) AS country_count,
    usual_country,
    coalesce(longest, 0) AS longest_fraud_run
FROM stored_users
LEFT JOIN stored_orders o USING (user_id)
LEFT JOIN usual USING (user_id)
LEFT JOIN runs USING (user_id)
GROUP BY ALL
