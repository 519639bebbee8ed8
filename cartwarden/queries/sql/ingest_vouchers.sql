SELECT *, NULL::BIGINT AS batch_id FROM stored_vouchers
UNION
SELECT voucher_code, voucher_name, discount_type, number, reading::DATE, loaded_at, batch_id
FROM voucher_feed JOIN {{shared/inserted_feed_rows}} USING (feed_seq, batch_id, loaded_at)
WHERE feed = 'vouchers'
