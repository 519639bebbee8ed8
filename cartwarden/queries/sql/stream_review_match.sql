SELECT DISTINCT arrival_seq, review_id, order_id, status, outcome
FROM {{shared/deliveries}} JOIN order_reviews USING (order_id)
WHERE reviewed_at BETWEEN received_at AND received_at + INTERVAL 7 DAY
