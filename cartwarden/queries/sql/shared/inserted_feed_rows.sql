-- The earliest offer of each new key among the batches without a bad row.
SELECT *
FROM (SELECT * FROM {{shared/feed_rows}} QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY feed, batch_id))
WHERE NOT is_stored
QUALIFY row_number() OVER (PARTITION BY feed, key ORDER BY feed_seq) = 1
