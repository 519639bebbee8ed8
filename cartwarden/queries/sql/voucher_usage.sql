WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY voucher_code, user_id) AS times FROM stored_orders WHERE voucher_code <> ''
)
SELECT
    coalesce(v.voucher_code, uses.voucher_code) AS voucher_code, v.voucher_code IS NOT NULL AS is_known, discount_type,
    count(order_id) AS order_count,
    count(DISTINCT user_id) AS user_count,
    count(DISTINCT user_id) FILTER (times >= 2) AS repeat_users,
    count(*) FILTER (amount < 5000000) AS small_orders,
    count(*) FILTER (uses.created_date::DATE > valid_until) AS expired_orders,
    count(*) FILTER (status = 'frauds') AS fraud_cases,
    coalesce(sum(amount), 0)::BIGINT AS amount_total
FROM stored_vouchers v FULL JOIN uses ON uses.voucher_code = v.voucher_code
GROUP BY ALL
