SELECT
    name AS user_name, email,
    count(*) AS total_fraud_attempts,
    sum(coalesce(amount, 0))::BIGINT AS total_fraud_value,
    string_agg(DISTINCT country, ', ' ORDER BY country) AS fraud_locations
FROM (SELECT * FROM stored_orders WHERE created_date::DATE <= DATE '2025-02-28')
LEFT JOIN (SELECT * FROM stored_users WHERE created_date::DATE <= DATE '2025-02-28') USING (user_id)
WHERE status = 'frauds'
GROUP BY ALL
