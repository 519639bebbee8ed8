SELECT user_id, arrival_seq, order_id, received_at AS listed_at, (sum(amount) OVER so_far)::BIGINT AS fraud_amount
FROM {{shared/first_arrivals}}
WHERE status = 'frauds' AND user_id IS NOT NULL
WINDOW so_far AS (PARTITION BY user_id ORDER BY arrival_seq)
QUALIFY row_number() OVER so_far = 3
