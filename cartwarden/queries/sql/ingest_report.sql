WITH batches AS (
    SELECT
        feed, batch_id,
        count(DISTINCT feed_seq) AS offered_rows,
        count(*) - offered_rows AS repeated_rows,
        count(DISTINCT feed_seq) FILTER (is_bad) AS bad_rows
    FROM {{shared/feed_rows}}
    GROUP BY feed, batch_id
),
inserts AS (SELECT feed, batch_id, count(*) AS inserted FROM {{shared/inserted_feed_rows}} GROUP BY ALL)
SELECT
    feed, batch_id, if(bad_rows > 0, 'rejected', 'committed') AS outcome, offered_rows, repeated_rows, bad_rows,
    coalesce(inserted, 0) AS inserted_rows, if(bad_rows > 0, 0, offered_rows - inserted_rows) AS ignored_rows
FROM batches LEFT JOIN inserts USING (feed, batch_id)
