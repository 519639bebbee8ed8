-- The orders of models built from the days before the enclosing row's `cutoff`, with their users and products.
SELECT
    order_id, status IS NOT DISTINCT FROM 'frauds' AS is_fraud,
    u.user_id IS NOT NULL AS user_known, p.product_id IS NOT NULL AS product_known,
    [name, email] AS user_group, [category, product_name] AS product_group
FROM (SELECT * FROM stored_orders WHERE created_date < cutoff) o
LEFT JOIN (SELECT * FROM stored_users WHERE created_date < cutoff) u ON u.user_id = o.user_id
LEFT JOIN (SELECT * FROM stored_products WHERE created_date < cutoff) p ON p.product_id = o.product_id
