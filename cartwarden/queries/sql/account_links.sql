WITH members AS (
    SELECT user_id, 'mailbox' AS kind, mailbox AS link FROM {{shared/mailboxes}}
    UNION
    SELECT user_id, 'voucher', voucher_code
    FROM stored_orders JOIN stored_users USING (user_id)
    WHERE voucher_code <> ''
)
SELECT user_id, kind, link, min(user_id) OVER sharers AS lowest_user_id
FROM members
WINDOW sharers AS (PARTITION BY kind, link)
QUALIFY count(*) OVER sharers >= 2 AND (kind = 'mailbox' OR count(*) OVER sharers <= 5)
