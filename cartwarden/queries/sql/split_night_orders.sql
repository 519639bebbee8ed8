SELECT
    user_id, created_date::DATE AS night,
    count(*) AS order_count,
    sum(quantity)::BIGINT AS quantity_total,
    sum(amount)::BIGINT AS amount_total,
    sum(if(status = 'genuine', amount, 0))::BIGINT AS passed_amount
FROM stored_orders
WHERE user_id IS NOT NULL AND hour(created_date) < 4 AND quantity BETWEEN 1 AND 100 AND amount BETWEEN 1 AND 100000000
GROUP BY ALL
HAVING quantity_total > 100 OR amount_total > 100000000
