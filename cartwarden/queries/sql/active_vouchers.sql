SELECT * REPLACE (discount_value::BIGINT AS discount_value) FROM stored_vouchers WHERE valid_until >= DATE '2025-03-01'
