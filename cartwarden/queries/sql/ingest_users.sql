SELECT *, NULL::BIGINT AS batch_id FROM stored_users
UNION
SELECT user_id, name, email, reading, batch_id
FROM user_feed JOIN {{shared/inserted_feed_rows}} USING (feed_seq, batch_id)
WHERE feed = 'users'
