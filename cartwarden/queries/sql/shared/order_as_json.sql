-- The enclosing row as an order message.
SELECT to_json({
    order_id: order_id, user_id: user_id, product_id: product_id, quantity: quantity, amount: amount,
    voucher_code: voucher_code, country: country, created_date: strftime(created_date, '%Y-%m-%dT%H:%M:%S')
})::VARCHAR
