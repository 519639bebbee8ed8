SELECT 'user' AS kind, user_id AS key_value, NULL::DATE AS valid_until FROM stored_users
UNION ALL SELECT 'product', product_id, NULL FROM stored_products
UNION ALL SELECT 'voucher', voucher_code, valid_until FROM stored_vouchers WHERE valid_until >= DATE '2025-03-01'
