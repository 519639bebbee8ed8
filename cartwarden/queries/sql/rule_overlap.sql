SELECT
    foreign_location, night_quantity, night_amount, voucher_abuse,
    count(*) AS order_count, count(DISTINCT user_id) AS user_count, coalesce(sum(amount), 0)::BIGINT AS amount_total
FROM {{shared/judged_orders}}
GROUP BY ALL
