WITH dated AS (SELECT *, created_date::DATE AS order_day FROM stored_orders WHERE created_date IS NOT NULL),
calendar AS (
    SELECT
        country,
        unnest((SELECT generate_series(min(order_day), max(order_day), INTERVAL 1 DAY) FROM dated))::DATE AS day
    FROM (SELECT DISTINCT country FROM dated)
),
daily AS (
    SELECT
        calendar.country, day AS order_day,
        count(order_id) AS order_count,
        count(*) FILTER (status = 'frauds') AS fraud_cases,
        coalesce(sum(amount) FILTER (status = 'frauds'), 0) AS saved
    FROM calendar LEFT JOIN dated ON dated.country IS NOT DISTINCT FROM calendar.country AND dated.order_day = day
    GROUP BY ALL
)
SELECT
    country, order_day, order_count, fraud_cases,
    (sum(fraud_cases) OVER week)::BIGINT AS fraud_cases_7d,
    sum(fraud_cases) OVER week / nullif(sum(order_count) OVER week, 0) AS fraud_share_7d,
    (sum(saved) OVER (PARTITION BY country ORDER BY order_day))::BIGINT AS saved_to_date
FROM daily
WINDOW week AS (PARTITION BY country ORDER BY order_day ROWS 6 PRECEDING)
