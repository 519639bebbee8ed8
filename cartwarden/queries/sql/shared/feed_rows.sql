-- The rows of the three feeds with their time and number read, and whether each is bad or its key is stored.
WITH offered AS (
    SELECT
        'users' AS feed, feed_seq, batch_id, loaded_at, user_id AS key, created_date AS time_text,
        NULL::VARCHAR AS number_text, length(name) > 100 OR length(email) > 100 AS too_long,
        user_id IN (SELECT user_id FROM stored_users) AS is_stored
    FROM user_feed
    UNION ALL
    SELECT
        'products', feed_seq, batch_id, loaded_at, product_id, created_date,
        price, length(product_name) > 100 OR length(category) > 50,
        product_id IN (SELECT product_id FROM stored_products)
    FROM product_feed
    UNION ALL
    SELECT
        'vouchers', feed_seq, batch_id, loaded_at, voucher_code, valid_until,
        discount_value, length(voucher_name) > 100 OR length(discount_type) > 20,
        voucher_code IN (SELECT voucher_code FROM stored_vouchers)
    FROM voucher_feed
)
SELECT
    *,
    CASE WHEN regexp_full_match(number_text, ' *[+-]?[0-9]+ *') THEN try_cast(number_text AS INT)::BIGINT END AS number,
    (
        key IS NULL OR length(key) > 50 OR too_long
        OR (time_text IS NOT NULL AND reading IS NULL) OR (number_text IS NOT NULL AND number IS NULL)
    ) IS TRUE AS is_bad
FROM offered, LATERAL {{shared/read_time_text}}
