SELECT order_id, foreign_location, night_quantity, night_amount, voucher_abuse, reasons FROM {{shared/judged_orders}}
