SELECT
    mailbox,
    count(DISTINCT user_id) AS account_count,
    first(user_id ORDER BY accounts.created_date NULLS LAST, user_id) AS first_user_id,
    count(order_id) AS order_count,
    count(*) FILTER (status = 'frauds') AS fraud_cases,
    coalesce(sum(amount) FILTER (status = 'frauds'), 0)::BIGINT AS fraud_amount
FROM {{shared/mailboxes}} AS accounts LEFT JOIN stored_orders USING (user_id)
GROUP BY mailbox
HAVING account_count >= 2
