SELECT arrival_seq, order_id, status, reasons FROM {{shared/deliveries}}
