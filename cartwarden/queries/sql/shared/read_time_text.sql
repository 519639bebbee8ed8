-- The clock reading and the offset of the enclosing row's time_text. The reading is null if it is no time.
SELECT
    CASE WHEN NOT starts_with(time_text, '0000') AND regexp_full_match(
        time_text,
        '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?'
    ) THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP) END AS reading,
    coalesce(try_cast(ltrim(regexp_extract(time_text, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 HOUR)
        AS utc_offset
