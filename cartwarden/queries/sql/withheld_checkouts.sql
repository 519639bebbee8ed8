SELECT checkout_seq, checkouts.order_id, amount, CASE
    WHEN checkouts.order_id IS NULL THEN 'missing_order_id'
    WHEN quantity IS NULL THEN 'missing_quantity'
    WHEN base_price IS NULL THEN 'missing_base_price'
    WHEN created_date IS NULL THEN 'missing_created_date'
    WHEN unknown_user THEN 'unknown_user'
    WHEN unknown_product THEN 'unknown_product'
    WHEN unknown_voucher THEN 'unknown_voucher'
    WHEN inactive_voucher THEN 'inactive_voucher'
END AS withheld_reason
FROM {{shared/priced_checkouts}} AS checkouts LEFT JOIN {{reference_check}} USING (checkout_seq)
WHERE withheld_reason IS NOT NULL
