WITH known AS {{shared/known_keys}}
SELECT
    arrival_seq, order_id,
    u.key IS NULL AS unknown_user,
    p.key IS NULL AS unknown_product,
    (voucher_code <> '') IS TRUE AND v.key IS NULL AS unknown_voucher,
    (v.key <> '') IS TRUE AND (v.valid_until >= created_date::DATE) IS NOT TRUE AS inactive_voucher
FROM {{shared/deliveries}}
LEFT JOIN known u ON u.feed = 'users' AND u.key = user_id AND u.since <= received_at
LEFT JOIN known p ON p.feed = 'products' AND p.key = product_id AND p.since <= received_at
LEFT JOIN known v ON v.feed = 'vouchers' AND v.key = voucher_code AND v.since <= received_at
WHERE unknown_user OR unknown_product OR unknown_voucher OR inactive_voucher
