-- Every message with its typed fields, and the reason why it is invalid, if it is.
-- DuckDB's reader allows NaN and trailing commas and takes the first of a repeated key; this ignores such text.
WITH documents AS (
    SELECT *, CASE WHEN json_valid(value) THEN value::JSON END AS doc FROM order_messages
),
fields AS (
    SELECT
        arrival_seq, received_at, value, doc,
        doc ->> 'order_id' AS order_id,
        doc ->> 'user_id' AS user_id,
        doc ->> 'product_id' AS product_id,
        CASE WHEN regexp_full_match((doc -> 'quantity')::VARCHAR, '-?[0-9]+')
            THEN try_cast(doc ->> 'quantity' AS BIGINT) END AS quantity,
        doc ->> 'amount' AS amount_text,
        replace(replace(amount_text, 'Rp.', ''), ',', '') AS amount_digits,
        CASE WHEN regexp_full_match(amount_digits, ' *[+-]?[0-9]+ *')
            THEN try_cast(amount_digits AS BIGINT) END AS amount,
        doc ->> 'voucher_code' AS voucher_code,
        doc ->> 'country' AS country,
        doc ->> 'created_date' AS time_text
    FROM documents
)
SELECT
    arrival_seq, received_at, value, order_id, user_id, product_id, quantity, amount, voucher_code, country,
    reading AS created_date, amount_text,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN NOT list_has_all(json_keys(doc), [
            'order_id', 'user_id', 'product_id', 'quantity', 'amount', 'voucher_code', 'country', 'created_date'
        ]) THEN 'missing_key'
        WHEN order_id IS NULL OR list_bool_or([
            json_type(doc, '$.' || name) NOT IN ('VARCHAR', 'NULL', 'BIGINT', 'UBIGINT') OR length(doc ->> name) > 50
            FOR name IN ['order_id', 'user_id', 'product_id', 'voucher_code', 'country']
        ]) THEN 'bad_text'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN amount IS NULL THEN 'bad_amount'
        WHEN reading IS NULL THEN 'bad_time'
    END AS reason
FROM fields, LATERAL {{shared/read_time_text}}
