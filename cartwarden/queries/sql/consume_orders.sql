SELECT *, NULL::BIGINT AS arrival_seq FROM stored_orders
UNION ALL
SELECT order_id, user_id, product_id, quantity, amount, voucher_code, country, created_date, status, arrival_seq
FROM {{shared/first_arrivals}} ANTI JOIN stored_orders USING (order_id)
