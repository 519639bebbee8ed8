SELECT * REPLACE (
    coalesce(quantity, 0)::BIGINT AS quantity,
    coalesce(amount, 0)::BIGINT AS amount,
    timezone('UTC', created_date) AS created_date
)
FROM stored_orders
WHERE stored_orders.created_date::DATE = DATE '2025-02-16'
