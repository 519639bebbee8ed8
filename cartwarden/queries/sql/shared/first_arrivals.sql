-- The first valid message of each order id.
SELECT * FROM {{shared/deliveries}} QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrival_seq) = 1
