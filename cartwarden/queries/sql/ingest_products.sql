SELECT *, NULL::BIGINT AS batch_id FROM stored_products
UNION
SELECT product_id, product_name, category, number, reading, batch_id
FROM product_feed JOIN {{shared/inserted_feed_rows}} USING (feed_seq, batch_id)
WHERE feed = 'products'
