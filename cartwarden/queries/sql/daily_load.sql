SELECT
    table_name, DATE '2025-02-16' AS load_day,
    count(created_date) AS row_count,
    coalesce(sum(value), 0)::BIGINT AS value_total,
    timezone('UTC', max(created_date)) AS last_created,
    if(row_count > 0, 'Success: ' || row_count || ' rows', 'No data') AS result
FROM (VALUES ('users'), ('products'), ('vouchers'), ('orders')) AS names(table_name)
LEFT JOIN (SELECT * FROM {{shared/dated_rows}} WHERE load_day = DATE '2025-02-16') USING (table_name)
GROUP BY table_name
