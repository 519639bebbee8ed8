SELECT
    name AS user_name, email,
    count(*) AS total_fraud_attempts,
    sum(amount)::BIGINT AS total_fraud_value,
    string_agg(DISTINCT country, ', ' ORDER BY country) AS fraud_locations
FROM stored_orders LEFT JOIN stored_users USING (user_id)
WHERE status = 'frauds'
GROUP BY ALL
