WITH classed AS (
    SELECT received_at, amount, CASE
        WHEN reason IS NOT NULL THEN 'invalid'
        WHEN order_id IN (SELECT order_id FROM stored_orders) THEN 'already_stored'
        WHEN row_number() OVER (PARTITION BY order_id, reason ORDER BY arrival_seq) > 1 THEN 'repeated'
        ELSE 'inserted'
    END AS class
    FROM {{shared/inspected_messages}}
)
SELECT
    received_at::DATE AS received_day,
    count(*) AS messages,
    count(*) FILTER (class = 'invalid') AS invalid,
    count(*) FILTER (class = 'already_stored') AS already_stored,
    count(*) FILTER (class = 'repeated') AS repeated,
    count(*) FILTER (class = 'inserted') AS inserted,
    sum(if(class = 'inserted', amount, 0))::BIGINT AS inserted_amount
FROM classed
GROUP BY ALL
