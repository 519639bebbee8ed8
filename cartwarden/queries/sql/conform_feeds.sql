-- Numbers with a point or an exponent go through a double here, which is exact up to 15 digits.
SELECT
    feed, feed_seq, key AS record_key, timezone('UTC', reading - utc_offset) AS time_value,
    CASE
        WHEN feed = 'users' THEN NULL
        WHEN regexp_full_match(number_text, ' *[+-]?\d+ *') THEN coalesce(try_cast(number_text AS BIGINT), 0)
        WHEN regexp_full_match(number_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            THEN coalesce(try_cast(trunc(try_cast(number_text AS DOUBLE)) AS BIGINT), 0)
        ELSE 0
    END AS number_value
FROM {{shared/feed_rows}}
