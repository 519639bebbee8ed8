WITH firings AS (
    UNPIVOT (
        SELECT
            confirmed, amount, foreign_location, night_quantity, night_amount, voucher_abuse, reasons <> '' AS any_rule
        FROM {{shared/judged_orders}} JOIN {{shared/labels}} USING (order_id)
    ) ON COLUMNS(* EXCLUDE (confirmed, amount)) INTO NAME rule_name VALUE fires
)
SELECT
    rule_name,
    count(*) FILTER (fires AND confirmed) AS true_positives,
    count(*) FILTER (fires AND NOT confirmed) AS false_positives,
    count(*) FILTER (NOT fires AND confirmed) AS false_negatives,
    coalesce(sum(amount) FILTER (fires AND NOT confirmed), 0)::BIGINT AS blocked_legit_amount,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM unnest(['foreign_location', 'night_quantity', 'night_amount', 'voucher_abuse', 'any_rule']) AS names(rule_name)
LEFT JOIN firings USING (rule_name)
GROUP BY rule_name
