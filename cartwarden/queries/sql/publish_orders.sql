SELECT checkout_seq, order_id, amount, prescreen, {{shared/order_as_json}} AS value
FROM {{shared/priced_checkouts}} ANTI JOIN {{reference_check}} USING (checkout_seq)
WHERE order_id IS NOT NULL AND amount IS NOT NULL AND created_date IS NOT NULL
