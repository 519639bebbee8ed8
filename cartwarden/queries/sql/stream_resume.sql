SELECT
    arrival_seq,
    (delivered.status IS NULL)::BIGINT AS reject_rows,
    (delivered.status IS NOT NULL)::BIGINT AS log_rows,
    (delivered.status IS NOT DISTINCT FROM 'frauds')::BIGINT AS alert_rows,
    (kept.status IS NOT NULL)::BIGINT AS order_rows
FROM order_messages
LEFT JOIN {{shared/deliveries}} AS delivered USING (arrival_seq)
LEFT JOIN {{shared/first_arrivals}} AS kept USING (arrival_seq)
