SELECT
    user_id, time_bucket(INTERVAL 5 MINUTE, created_date) - to_minutes(back) AS window_start,
    count(*) AS checkout_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_total,
    count(*) FILTER (voucher_code <> '') AS voucher_checkouts
FROM (SELECT *, unnest([0, 5]) AS back FROM checkouts)
WHERE user_id IS NOT NULL AND created_date IS NOT NULL
GROUP BY ALL
HAVING checkout_count >= 4
