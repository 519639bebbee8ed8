SELECT
    checkout_seq, order_id,
    u.user_id IS NULL AS unknown_user,
    p.product_id IS NULL AS unknown_product,
    (c.voucher_code <> '') IS TRUE AND v.voucher_code IS NULL AS unknown_voucher,
    (v.voucher_code <> '') IS TRUE AND (valid_until >= c.created_date::DATE) IS NOT TRUE AS inactive_voucher
FROM checkouts c
LEFT JOIN stored_users u ON u.user_id = c.user_id
LEFT JOIN stored_products p ON p.product_id = c.product_id
LEFT JOIN stored_vouchers v ON v.voucher_code = c.voucher_code
WHERE unknown_user OR unknown_product OR unknown_voucher OR inactive_voucher
