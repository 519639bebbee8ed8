-- The four rules on the enclosing row, with the reasons and the verdict that they give.
SELECT
    country IS DISTINCT FROM 'ID' AS foreign_location,
    (quantity > 100 AND hour(created_date) < 4) IS TRUE AS night_quantity,
    (amount > 100000000 AND hour(created_date) < 4) IS TRUE AS night_amount,
    (voucher_code <> '' AND amount < 5000000) IS TRUE AS voucher_abuse,
    concat_ws(
        ', ',
        CASE WHEN foreign_location THEN 'Foreign Location' END,
        CASE WHEN night_quantity THEN 'High Qty (' || quantity || ') at Night' END,
        CASE WHEN night_amount THEN 'High Amount at Night' END,
        CASE WHEN voucher_abuse THEN 'Voucher Abuse' END
    ) AS reasons,
    CASE WHEN reasons = '' THEN 'genuine' ELSE 'frauds' END AS verdict
