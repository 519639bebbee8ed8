SELECT
    arrival_seq, order_id, user_id, product_id, quantity, amount, voucher_code, country, created_date,
    hour(created_date)::INT AS order_hour
FROM {{shared/deliveries}}
