SELECT
    grouping(order_month, category, country)::INT AS rolled_up, order_month, category, country,
    count(*) AS order_count,
    count(*) FILTER (status = 'frauds') AS fraud_cases,
    count(DISTINCT user_id) FILTER (status = 'frauds') AS fraud_users,
    coalesce(sum(amount) FILTER (status = 'frauds'), 0)::BIGINT AS saved_amount
FROM (SELECT *, date_trunc('month', created_date)::DATE AS order_month FROM stored_orders)
LEFT JOIN stored_products USING (product_id)
GROUP BY CUBE (order_month, category, country)
HAVING order_count > 0
