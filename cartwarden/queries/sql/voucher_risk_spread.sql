WITH RECURSIVE ties AS MATERIALIZED (
    SELECT DISTINCT user_id, voucher_code FROM stored_orders WHERE user_id IS NOT NULL AND voucher_code <> ''
),
risks AS (
    SELECT user_id, avg((status IS NOT DISTINCT FROM 'frauds')::INT) AS own_risk, own_risk AS risk, 0 AS step
    FROM stored_orders
    WHERE user_id IS NOT NULL
    GROUP BY user_id
    UNION ALL
    SELECT user_id, own_risk, own_risk / 2 + coalesce(avg(voucher_risk), own_risk) / 2, step + 1
    FROM (
        SELECT *, CASE WHEN voucher_code IS NOT NULL THEN avg(risk) OVER (PARTITION BY voucher_code) END AS voucher_risk
        FROM risks LEFT JOIN ties USING (user_id)
        WHERE step < 10
    )
    GROUP BY user_id, own_risk, step
)
SELECT user_id, own_risk, risk AS spread_risk FROM risks WHERE step = 10
