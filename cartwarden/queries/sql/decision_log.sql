SELECT
    arrival_seq, order_id,
    CASE status
        WHEN 'frauds'
            THEN format(
                '   >>> [FRAUD]   Order: {} | User: {} | Reason: {}', order_id, coalesce(user_id, 'None'), reasons
            )
        ELSE format('[OK]   Order: {} | Status: Genuine', order_id)
    END AS line
FROM {{shared/deliveries}}
