WITH sound AS (
    SELECT DISTINCT feed, feed_seq, key, reading, number
    FROM {{shared/feed_rows}}
    QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY feed, batch_id)
),
compared AS (
    SELECT feed, feed_seq, offer.batch_id, key AS record_key, concat_ws(
        ', ',
        CASE WHEN offer.name IS DISTINCT FROM held.name THEN 'name' END,
        CASE WHEN offer.email IS DISTINCT FROM held.email THEN 'email' END,
        CASE WHEN reading IS DISTINCT FROM held.created_date THEN 'created_date' END
    ) AS differing_fields
    FROM sound JOIN user_feed offer USING (feed_seq) JOIN {{ingest_users}} AS held USING (user_id)
    WHERE feed = 'users'
    UNION
    SELECT feed, feed_seq, offer.batch_id, key, concat_ws(
        ', ',
        CASE WHEN offer.product_name IS DISTINCT FROM held.product_name THEN 'product_name' END,
        CASE WHEN offer.category IS DISTINCT FROM held.category THEN 'category' END,
        CASE WHEN number IS DISTINCT FROM held.price THEN 'price' END,
        CASE WHEN reading IS DISTINCT FROM held.created_date THEN 'created_date' END
    )
    FROM sound JOIN product_feed offer USING (feed_seq) JOIN {{ingest_products}} AS held USING (product_id)
    WHERE feed = 'products'
    UNION
    SELECT feed, feed_seq, offer.batch_id, key, concat_ws(
        ', ',
        CASE WHEN offer.voucher_name IS DISTINCT FROM held.voucher_name THEN 'voucher_name' END,
        CASE WHEN offer.discount_type IS DISTINCT FROM held.discount_type THEN 'discount_type' END,
        CASE WHEN number IS DISTINCT FROM held.discount_value THEN 'discount_value' END,
        CASE WHEN reading::DATE IS DISTINCT FROM held.valid_until THEN 'valid_until' END
    )
    FROM sound JOIN voucher_feed offer USING (feed_seq) JOIN {{ingest_vouchers}} AS held USING (voucher_code)
    WHERE feed = 'vouchers'
)
SELECT * FROM compared WHERE differing_fields <> ''
