-- The checkouts with their price and the producer's quick flag.
SELECT
    *,
    base_price::BIGINT * quantity AS gross,
    CASE WHEN voucher_code <> '' THEN (gross::HUGEINT * 9 // 10)::BIGINT ELSE gross END AS amount,
    CASE WHEN quantity > 100 OR amount > 100000000 OR country IS DISTINCT FROM 'ID'
        THEN 'FLAGGED' ELSE 'SENT' END AS prescreen
FROM checkouts
