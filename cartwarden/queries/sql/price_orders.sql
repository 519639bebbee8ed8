SELECT checkout_seq, order_id, gross, amount, prescreen FROM {{shared/priced_checkouts}}
