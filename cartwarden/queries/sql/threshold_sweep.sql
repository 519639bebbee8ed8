WITH by_night_end AS (SELECT unnest([3, 4, 6]) AS night_end),
by_quantity AS (SELECT *, unnest([50, 100, 125])::BIGINT AS quantity_limit FROM by_night_end),
by_amount AS (SELECT *, unnest([50000000, 100000000, 200000000])::BIGINT AS amount_limit FROM by_quantity),
grid AS (SELECT *, unnest([1000000, 5000000, 10000000])::BIGINT AS voucher_limit FROM by_amount),
trials AS (
    SELECT
        grid.*, amount, reasons <> '' AS was_flagged,
        (
            foreign_location
            OR (hour(created_date) < night_end AND (quantity > quantity_limit OR amount > amount_limit))
            OR (voucher_code <> '' AND amount < voucher_limit)
        ) IS TRUE AS is_flagged
    FROM grid LEFT JOIN {{shared/judged_orders}} ON true
)
SELECT
    night_end, quantity_limit, amount_limit, voucher_limit,
    count(*) FILTER (is_flagged) AS flagged_orders,
    coalesce(sum(amount) FILTER (is_flagged), 0)::BIGINT AS flagged_amount,
    count(*) FILTER (is_flagged AND NOT was_flagged) AS newly_flagged,
    count(*) FILTER (was_flagged AND NOT is_flagged) AS newly_cleared
FROM trials
GROUP BY ALL
