SELECT
    arrival_seq, user_id, 'FRAUD DETECTED: ' || order_id AS title, amount_text, reasons,
    json_object('embeds', [json_object('title', title, 'color', 15548997, 'fields', [
        json_object('name', 'User', 'value', user_id, 'inline', true),
        json_object('name', 'Amount', 'value', amount_text, 'inline', true),
        json_object('name', 'Reason', 'value', reasons)
    ])])::VARCHAR AS payload
FROM {{shared/deliveries}}
WHERE status = 'frauds'
