WITH weekly AS (
    SELECT
        date_trunc('week', o.created_date)::DATE AS week_start, category, product_id, product_name,
        count(*) AS fraud_cases, coalesce(sum(amount), 0)::BIGINT AS saved_amount
    FROM stored_orders o JOIN stored_products USING (product_id)
    WHERE status = 'frauds' AND o.created_date IS NOT NULL
    GROUP BY ALL
)
SELECT
    week_start, category, (row_number() OVER ranking)::INT AS place, product_id, product_name, fraud_cases, saved_amount
FROM weekly
WINDOW ranking AS (PARTITION BY week_start, category ORDER BY fraud_cases DESC, saved_amount DESC, product_id)
QUALIFY place <= 5
