-- Every ordered pair of accounts that share a mailbox or a rarely used voucher.
WITH members AS {{account_links}}
SELECT DISTINCT one.user_id, other.user_id AS neighbour
FROM members one JOIN members other USING (kind, link)
WHERE one.user_id <> other.user_id
