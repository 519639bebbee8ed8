SELECT
    created_date::DATE AS load_day,
    count(*) FILTER (arrival_seq IS NULL) AS rows_before,
    count(*) AS rows_after,
    coalesce(sum(amount), 0)::BIGINT AS amount_total,
    count(*) FILTER (status = 'frauds') AS fraud_cases,
    count(arrival_seq) > 0 AS reloaded
FROM {{consume_orders}}
WHERE created_date IS NOT NULL
GROUP BY ALL
