WITH discounts AS (
    SELECT
        voucher_code, discount_type, discount_value::BIGINT AS discount_value, gross - amount AS granted,
        least(gross, greatest(0, if(discount_type = 'PERCENT', gross::HUGEINT * discount_value // 100, discount_value)))
            AS promised
    FROM {{shared/priced_checkouts}} JOIN stored_vouchers USING (voucher_code)
    WHERE voucher_code <> '' AND gross > 0 AND discount_type IN ('PERCENT', 'FIXED') AND discount_value IS NOT NULL
)
SELECT
    voucher_code, discount_type, discount_value,
    count(*) AS checkout_count,
    sum(granted)::BIGINT AS granted_discount,
    sum(promised)::BIGINT AS promised_discount,
    sum(granted - promised)::BIGINT AS excess_discount
FROM discounts
GROUP BY ALL
