-- Takes each user's alerts one at a time, remembering the last one sent and the number held since.
WITH RECURSIVE alerts AS MATERIALIZED (
    SELECT
        arrival_seq, order_id, user_id, received_at, row_number() OVER (PARTITION BY user_id ORDER BY arrival_seq) AS n
    FROM {{shared/deliveries}}
    WHERE status = 'frauds'
),
walk AS (
    SELECT arrival_seq, order_id, user_id, n, true AS is_sent, received_at AS last_sent_at, 0::BIGINT AS held_before
    FROM alerts
    WHERE n = 1
    UNION ALL
    SELECT
        alerts.arrival_seq, alerts.order_id, alerts.user_id, alerts.n,
        received_at >= last_sent_at + INTERVAL 1 HOUR AS goes_out,
        if(goes_out, received_at, last_sent_at),
        if(is_sent, 0, held_before + 1)
    FROM walk JOIN alerts ON alerts.user_id IS NOT DISTINCT FROM walk.user_id AND alerts.n = walk.n + 1
)
SELECT arrival_seq, order_id, user_id, held_before FROM walk WHERE is_sent
