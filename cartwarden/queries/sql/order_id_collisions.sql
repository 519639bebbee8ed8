SELECT
    lost.arrival_seq, order_id, holder.arrival_seq AS holder_seq, lost.amount AS lost_amount,
    concat_ws(
        ', ',
        CASE WHEN lost.user_id IS DISTINCT FROM holder.user_id THEN 'user_id' END,
        CASE WHEN lost.product_id IS DISTINCT FROM holder.product_id THEN 'product_id' END,
        CASE WHEN lost.quantity IS DISTINCT FROM holder.quantity THEN 'quantity' END,
        CASE WHEN lost.amount IS DISTINCT FROM holder.amount THEN 'amount' END,
        CASE WHEN lost.voucher_code IS DISTINCT FROM holder.voucher_code THEN 'voucher_code' END,
        CASE WHEN lost.country IS DISTINCT FROM holder.country THEN 'country' END,
        CASE WHEN date_trunc('second', lost.created_date) IS DISTINCT FROM date_trunc('second', holder.created_date)
            THEN 'created_date' END
    ) AS differing_fields
FROM {{shared/deliveries}} AS lost JOIN {{consume_orders}} AS holder USING (order_id)
WHERE differing_fields <> ''
