SELECT order_id, status AS old_status, verdict AS new_status, reasons
FROM {{shared/judged_orders}}
WHERE status IS DISTINCT FROM verdict
