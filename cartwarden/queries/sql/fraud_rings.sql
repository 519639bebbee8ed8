WITH RECURSIVE pairs AS MATERIALIZED {{shared/linked_pairs}},
reach AS (
    SELECT user_id, user_id AS origin FROM pairs
    UNION
    SELECT neighbour, origin FROM reach JOIN pairs USING (user_id) WHERE origin < neighbour
),
members AS (SELECT user_id, min(origin) AS ring_id FROM reach GROUP BY ALL),
rings AS (
    SELECT
        ring_id,
        count(DISTINCT user_id) AS ring_size,
        count(*) FILTER (status = 'frauds') AS ring_fraud_cases,
        coalesce(sum(amount) FILTER (status = 'frauds'), 0)::BIGINT AS ring_fraud_amount
    FROM members LEFT JOIN stored_orders USING (user_id)
    GROUP BY ALL
)
SELECT * FROM members JOIN rings USING (ring_id)
