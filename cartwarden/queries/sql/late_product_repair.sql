SELECT order_id, product_id, category, product_name, price AS unit_price
FROM stored_orders JOIN {{ingest_products}} USING (product_id)
WHERE batch_id IS NOT NULL
