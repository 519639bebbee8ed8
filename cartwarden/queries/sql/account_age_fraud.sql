SELECT
    date_trunc('week', u.created_date)::DATE AS signup_week,
    if(o.created_date::DATE < u.created_date::DATE, -1, (o.created_date::DATE - u.created_date::DATE) // 7)::INT
        AS age_weeks,
    count(*) AS order_count,
    count(DISTINCT user_id) AS active_users,
    count(*) FILTER (status = 'frauds') AS fraud_cases,
    count(DISTINCT user_id) FILTER (status = 'frauds') AS fraud_users,
    fraud_cases / order_count AS fraud_share
FROM stored_orders o JOIN stored_users u USING (user_id)
WHERE o.created_date IS NOT NULL AND u.created_date IS NOT NULL
GROUP BY signup_week, age_weeks
