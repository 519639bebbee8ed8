SELECT
    date_trunc('hour', created_date) AS hour_start, country,
    count(*) AS deliveries,
    count(*) FILTER (status = 'frauds') AS alerts,
    sum(if(status = 'frauds', amount, 0))::BIGINT AS alert_amount
FROM {{shared/deliveries}}
GROUP BY ALL
