WITH rejects AS (
    SELECT
        arrival_seq, reason, order_id, voucher_code, country,
        CASE WHEN reason <> 'bad_json' THEN value::JSON END AS doc,
        doc ->> 'quantity' AS quantity_text,
        CASE WHEN regexp_full_match(amount_text, 'Rp\.? *-?([0-9]+|[0-9]{1,3}(\.[0-9]{3})+)')
            THEN regexp_replace(amount_text, '[^0-9-]', '', 'g')
            ELSE replace(replace(amount_text, 'Rp.', ''), ',', '') END AS digits,
        regexp_replace(doc ->> 'created_date', '^([0-9]{2})/([0-9]{2})/([0-9]{4})', '\3-\2-\1') AS time_text
    FROM {{shared/inspected_messages}}
    WHERE reason IS NOT NULL
),
typed AS (
    SELECT
        arrival_seq, order_id, voucher_code, country, reading AS created_date,
        try_cast(quantity_text AS BIGINT) AS quantity, try_cast(digits AS BIGINT) AS amount
    FROM rejects, LATERAL {{shared/read_time_text}}
    WHERE reason IN ('bad_quantity', 'bad_amount', 'bad_time')
        AND regexp_full_match(quantity_text, ' *[+-]?[0-9]+ *') AND regexp_full_match(digits, ' *[+-]?[0-9]+ *')
),
mended AS (
    SELECT
        *,
        order_id IN (SELECT order_id FROM stored_orders UNION SELECT order_id FROM {{shared/deliveries}})
            OR arrival_seq > min(arrival_seq) OVER (PARTITION BY order_id) AS is_taken
    FROM typed, LATERAL {{shared/judge_order}}
    WHERE quantity IS NOT NULL AND amount IS NOT NULL AND created_date IS NOT NULL
)
SELECT
    arrival_seq, CASE is_taken WHEN true THEN 'duplicate' WHEN false THEN 'recovered' ELSE 'unmendable' END AS outcome,
    mended.order_id, quantity, amount, created_date, verdict AS status
FROM rejects LEFT JOIN mended USING (arrival_seq)
