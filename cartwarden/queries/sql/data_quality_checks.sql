WITH counts AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (u.user_id IS NULL) AS user_known,
        count(*) FILTER (p.product_id IS NULL) AS product_known,
        count(*) FILTER (o.voucher_code <> '' AND v.voucher_code IS NULL) AS voucher_known,
        count(*) FILTER ((status IN ('frauds', 'genuine')) IS NOT TRUE) AS status_accepted,
        count(*) FILTER ((quantity > 0) IS NOT TRUE) AS quantity_positive,
        count(*) FILTER ((amount > 0) IS NOT TRUE) AS amount_positive,
        count(*) FILTER (o.created_date IS NULL) AS dated
    FROM stored_orders o
    LEFT JOIN stored_users u ON u.user_id = o.user_id
    LEFT JOIN stored_products p ON p.product_id = o.product_id
    LEFT JOIN stored_vouchers v ON v.voucher_code = o.voucher_code
)
SELECT check_name, checked_rows, failed_rows, failed_rows = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE checked_rows) INTO NAME check_name VALUE failed_rows)
