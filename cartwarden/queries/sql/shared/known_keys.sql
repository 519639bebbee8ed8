-- Every master key, and since when it has been known.
SELECT feed, key, loaded_at AS since, reading::DATE AS valid_until FROM {{shared/inserted_feed_rows}}
UNION ALL SELECT 'users', user_id, '-infinity'::TIMESTAMP, NULL FROM stored_users
UNION ALL SELECT 'products', product_id, '-infinity'::TIMESTAMP, NULL FROM stored_products
UNION ALL SELECT 'vouchers', voucher_code, '-infinity'::TIMESTAMP, valid_until FROM stored_vouchers
