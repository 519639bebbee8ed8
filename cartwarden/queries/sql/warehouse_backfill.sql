SELECT table_name, load_day, count(*) AS row_count, sum(value)::BIGINT AS value_total
FROM {{shared/dated_rows}}
GROUP BY ALL
