WITH cases AS (
    SELECT confirmed, [
        trait FOR trait IN [
            CASE WHEN quantity > 100 THEN 'bulk' END,
            'category=' || category,
            'country=' || country,
            CASE WHEN hour(o.created_date) < 4 THEN 'night' END,
            CASE WHEN voucher_code <> '' THEN 'voucher' END
        ] IF trait IS NOT NULL
    ] AS traits
    FROM stored_orders o JOIN {{shared/labels}} USING (order_id) LEFT JOIN stored_products USING (product_id)
),
subsets AS (SELECT *, unnest(range(1, 1 << len(traits))) AS picked FROM cases)
SELECT
    array_to_string([trait FOR trait, i IN traits IF picked & (1 << (i - 1)) > 0], ' & ') AS pattern,
    count(*) FILTER (confirmed) AS fraud_orders,
    count(*) AS labelled_orders,
    fraud_orders / labelled_orders / (SELECT avg(confirmed::INT) FROM cases) AS lift
FROM subsets
GROUP BY pattern
HAVING fraud_orders >= 2 AND fraud_orders * 100 >= (SELECT count(*) FROM cases WHERE confirmed)
