WITH delays AS (
    SELECT
        received_at::DATE AS received_day,
        date_sub('second', date_trunc('second', created_date), date_trunc('second', received_at)) AS delay,
        received_at >= created_date::DATE + 1 + TIME '03:55:00' AS missed
    FROM {{shared/deliveries}}
)
SELECT
    received_day,
    count(*) AS messages,
    count(*) FILTER (delay < 0) AS future_dated,
    count(*) FILTER (missed) AS missed_load,
    list(delay ORDER BY delay)[(messages + 1) // 2] AS median_delay,
    list(delay ORDER BY delay)[(99 * messages + 99) // 100] AS p99_delay,
    max(delay) AS max_delay
FROM delays
GROUP BY received_day
