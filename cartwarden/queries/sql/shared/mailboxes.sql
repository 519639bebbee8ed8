-- The users whose email names a mailbox.
SELECT user_id, created_date, split_part(parts[1], '+', 1) || '@' || parts[2] AS mailbox
FROM (
    SELECT *, string_split(
        translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '@'
    ) AS parts
    FROM stored_users
)
WHERE len(parts) = 2
