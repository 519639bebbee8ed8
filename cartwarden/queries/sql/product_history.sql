WITH sound AS (
    SELECT * FROM {{shared/feed_rows}} WHERE feed = 'products' QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY batch_id)
),
offers AS (
    SELECT product_id, product_name, category, price::BIGINT AS price, NULL::BIGINT AS feed_seq, NULL AS loaded_at
    FROM stored_products
    UNION
    SELECT product_id, product_name, category, number, feed_seq, loaded_at
    FROM product_feed JOIN sound USING (feed_seq, loaded_at)
),
openings AS (
    SELECT *, {name: product_name, category: category, price: price} AS terms
    FROM offers
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY product_id ORDER BY feed_seq NULLS FIRST)
)
SELECT
    product_id, (row_number() OVER in_turn)::INT AS version, product_name, category, price,
    loaded_at AS valid_from, lead(loaded_at) OVER in_turn AS valid_to, valid_to IS NULL AS is_current
FROM openings
WINDOW in_turn AS (PARTITION BY product_id ORDER BY feed_seq NULLS FIRST)
