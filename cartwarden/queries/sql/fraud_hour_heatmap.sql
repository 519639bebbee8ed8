SELECT
    (cell // 24 + 1)::INT AS weekday, (cell % 24)::INT AS order_hour,
    count(order_id) AS order_count,
    count(*) FILTER (status = 'frauds') AS fraud_cases,
    coalesce(sum(amount) FILTER (status = 'frauds'), 0)::BIGINT AS saved_amount,
    fraud_cases / nullif(order_count, 0) AS fraud_share
FROM range(168) AS week(cell) LEFT JOIN stored_orders ON cell = (isodow(created_date) - 1) * 24 + hour(created_date)
GROUP BY cell
