WITH marked AS (
    SELECT
        *,
        created_date > lag(created_date) OVER (PARTITION BY user_id ORDER BY created_date) + INTERVAL 30 MINUTE AS opens
    FROM checkouts
    WHERE user_id IS NOT NULL AND created_date IS NOT NULL
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY created_date) AS session FROM marked)
SELECT
    user_id, min(created_date) AS session_start, max(created_date) AS session_end,
    count(*) AS checkout_count,
    coalesce(sum(quantity), 0)::BIGINT AS quantity_total,
    count(*) FILTER (country IS DISTINCT FROM 'ID') AS foreign_checkouts
FROM numbered
GROUP BY user_id, session
