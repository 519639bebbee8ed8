WITH RECURSIVE pairs AS MATERIALIZED {{shared/linked_pairs}},
reached(user_id, hops, nearest_user_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id
    FROM stored_orders JOIN {{shared/labels}} USING (order_id) SEMI JOIN stored_users USING (user_id)
    WHERE confirmed
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_user_id)
    FROM reached JOIN pairs USING (user_id)
    WHERE neighbour NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY neighbour
)
SELECT * FROM reached
