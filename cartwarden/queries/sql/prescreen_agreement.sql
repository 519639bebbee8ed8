SELECT
    created_date::DATE AS order_day, prescreen, verdict AS status,
    count(*) AS order_count, sum(amount)::BIGINT AS amount_total
FROM {{shared/priced_checkouts}}, LATERAL {{shared/judge_order}}
WHERE amount IS NOT NULL AND created_date IS NOT NULL
GROUP BY ALL
