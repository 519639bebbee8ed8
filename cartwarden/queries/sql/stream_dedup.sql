SELECT order_id, user_id, product_id, quantity, amount, voucher_code, country, created_date, arrival_seq
FROM {{shared/first_arrivals}}
