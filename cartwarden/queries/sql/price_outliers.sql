SELECT
    order_id, product_id, status, paid_price,
    quantile_disc(paid_price, 0.5) OVER (PARTITION BY product_id) AS median_price,
    count(*) OVER (PARTITION BY product_id) AS product_orders
FROM (
    SELECT *, amount::BIGINT // quantity AS paid_price
    FROM stored_orders
    WHERE product_id IS NOT NULL AND quantity > 0 AND amount > 0
)
QUALIFY 2 * paid_price < median_price OR paid_price > 2 * median_price
