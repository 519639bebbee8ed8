SELECT
    order_id,
    row_number() OVER (ORDER BY created_date NULLS LAST, order_id) AS replay_seq,
    {{shared/order_as_json}} AS value
FROM stored_orders
