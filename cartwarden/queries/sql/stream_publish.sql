WITH known AS {{shared/known_keys}}
SELECT checkout_seq, order_id, amount, prescreen, {{shared/order_as_json}} AS value
FROM {{shared/priced_checkouts}}
JOIN known u ON u.feed = 'users' AND u.key = user_id AND u.since <= created_date
JOIN known p ON p.feed = 'products' AND p.key = product_id AND p.since <= created_date
LEFT JOIN known v ON v.feed = 'vouchers' AND v.key = voucher_code AND v.since <= created_date
WHERE order_id IS NOT NULL AND amount IS NOT NULL
    AND (coalesce(voucher_code, '') = '' OR v.valid_until >= created_date::DATE)
